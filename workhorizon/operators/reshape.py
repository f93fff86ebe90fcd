"""Reshape DataFrames between wide format (one column per year) and long format."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.functions.columns import as_column, quoted
from workhorizon.functions.text import snake_case_name

YEAR_PATTERN = "2[0-9]{3}"


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a case-insensitive regex match."""
    return [name for name in df.columns if re.search(pattern, name, re.IGNORECASE)]


def year_columns(df: DataFrame) -> dict[int, str]:
    """Map years, in ascending order, to columns named like ``2024`` or ``y2024``."""
    names = columns_matching(df, rf"^y?{YEAR_PATTERN}\Z")
    return dict(sorted((int(name[-4:]), name) for name in names))


def clean_names(df: DataFrame) -> DataFrame:
    """Convert non-year column names to snake_case and add numeric suffixes to duplicates."""
    names = unique_names(
        [
            raw if re.fullmatch(YEAR_PATTERN, raw) else snake_case_name(raw)
            for raw in df.columns
        ]
    )
    return df if names == df.columns else df.toDF(*names)


def unique_names(names: list[str]) -> list[str]:
    """Suffix duplicates with ``_2``, ``_3``, etc. until all names are unique, ignoring case."""
    while len(set(lowercased := [name.lower() for name in names])) < len(names):
        occurrences = [
            lowercased[: index + 1].count(name) for index, name in enumerate(lowercased)
        ]
        names = [
            name if n == 1 else f"{name}_{n}" for name, n in zip(names, occurrences)
        ]
    return names


def per_year_array(
    years: Mapping[int, str], transform: Callable[[Column], Column] | None = None
) -> Column:
    """Build an array of the year columns, optionally applying ``transform`` (e.g. sum) to each."""
    year_cols = map(as_column, years.values())
    return F.array(*(map(transform, year_cols) if transform else year_cols))


def aggregate_elementwise(agg_func: str, array_col: str, size: int) -> Column:
    """Apply a SQL aggregate such as ``sum`` element-wise to an array column."""
    elements_sql = ", ".join(
        f"{agg_func}({quoted(array_col)}[{index}])" for index in range(size)
    )
    return F.expr(f"array({elements_sql})").alias(array_col)


def explode_years(df: DataFrame, years: Iterable[int], *measures: str) -> DataFrame:
    """Explode :func:`per_year_array` columns into one row per year.

    Aggregating before exploding shuffles each key once instead of once per year.
    """
    id_cols = [quoted(name) for name in df.columns if name not in measures]
    exploded_df = df.select(
        "*", F.posexplode(F.lit(list(years))).alias("_index", "year")
    )
    return exploded_df.select(
        *id_cols, "year", *(F.get(m, "_index").alias(m) for m in measures)
    )


def unpivot_years(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the year columns into rows of ``keys``, ``year`` and ``value``, keeping nulls."""
    years = year_columns(df)
    return explode_years(
        df.select(*keys, per_year_array(years).alias("value")), years, "value"
    )


def unpivot_labelled(
    df: DataFrame, labels: Mapping[str, str], label_col: str, value_col: str = "value"
) -> DataFrame:
    """Unpivot the columns in ``labels`` into labelled rows, keeping the others as identifiers."""
    id_cols = [quoted(column) for column in df.columns if column not in labels]
    measures = [as_column(column).alias(label) for column, label in labels.items()]
    return df.unpivot(id_cols, measures, label_col, value_col)


def pivot_years(
    df: DataFrame, keys: Sequence[str], labels: Mapping[str, str], label_col: str
) -> DataFrame:
    """Pivot on ``label_col`` into one row per key, with a :func:`per_year_array` for each label.

    Rows with other labels are dropped. Keys with duplicate rows for a label are flagged in
    ``conflict``, so that duplicates are not resolved silently.
    """
    year_cols = year_columns(df).values()
    df = df.withColumn(
        "_place", F.array_position(F.lit(list(labels.values())), F.col(label_col))
    )
    label_positions = range(1, len(labels) + 1)
    array_exprs = (
        f"array({', '.join(f'max(if(_place = {n}, {quoted(year)}, NULL))' for year in year_cols)})"
        for n in label_positions
    )
    conflict_expr = " OR ".join(f"count_if(_place = {n}) > 1" for n in label_positions)
    grouped = df.filter(F.col(label_col).isin(*labels.values())).groupBy(*keys)
    return grouped.agg(*map(F.expr, [*array_exprs, conflict_expr])).toDF(
        *keys, *labels, "conflict"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    # Spark re-analyses the plan on each union, so a balanced tree plans much faster than a chain.
    dfs = list(dfs)
    mid = len(dfs) // 2
    if not mid:
        return dfs[0]
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )
