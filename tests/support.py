"""Helpers for comparing Spark results with expected rows."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

# Prevent AQE from coalescing small inputs into a single partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def plain(value):
    """Convert Spark or DuckDB rows, structs and lists to nested tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def rows_of(table: DataFrame) -> list[tuple]:
    return [plain(row) for row in table.collect()]


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(table: DataFrame, expected: Iterable) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    actual_rows = sorted(rows_of(table), key=_sort_key)
    expected_rows = sorted(map(plain, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(row, expected_row), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(table: DataFrame, sql: str, folder: str) -> None:
    with connect_duckdb(folder) as connection:
        cursor = connection.execute(sql)
        assert table.columns == [column[0] for column in cursor.description]
        assert_rows_equal(table, cursor.fetchall())
