"""Read every tab of a workbook as a DataFrame with an inferred schema.

Each tab of each file is streamed from storage by a separate task. Only names, headers and a few
counts per column are collected to the driver for schema inference.
"""

import posixpath
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from workhorizon.execution import materialize
from workhorizon.functions.text import number_as_text
from workhorizon.operators.reshape import unique_names
from workhorizon.sources import xlsx
from workhorizon.sources.files import SharedPath, arrow_location
from workhorizon.sources.tables import InputError
from workhorizon.sources.workbook_sink import CONTINUATION_NOTICE, PART_PATTERN
from workhorizon.sources.xlsx_batches import CELLS_SCHEMA, read_non_empty_rows

ROW_NUMBER = "row_number"

_POSITION_SCHEMA = pa.schema(dict.fromkeys(["part", "tab", "sheet_row"], pa.int32()))
_DECODED_SCHEMA = pa.schema(
    [*_POSITION_SCHEMA, *CELLS_SCHEMA, ("size", pa.int64()), ("problem", pa.string())]
)
_EMPTY_PROFILE = Row(texts=0, numbers=0, whole=0, full=0)


def read_workbook(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Return a DataFrame per tab name, with ``row_number`` followed by the header row's columns.

    Numeric columns are ``bigint`` if all values are integers, otherwise ``double``. All other
    columns are strings, and text is never parsed as a number. Empty and error cells are null, and
    rows with no cells are skipped. Columns without a header are named by their letter, and
    duplicate names are numbered.

    Overflow from :func:`write_workbooks` is reassembled: rows from sibling part files and text from
    overflow columns. Raises ``InputError`` if any part is corrupt or missing.
    """
    paths = _list_part_files(spark, SharedPath(spark, location).qualified())
    tabs = _read_tab_names(paths)
    decoded_df = _decode_tabs(spark, paths, len(tabs))
    summaries = (
        decoded_df.where("sheet_row = 0")
        .withColumn(
            "headers", F.coalesce(F.zip_with("texts", "numbers", _as_text), F.array())
        )
        .groupBy("tab", "part")
        .agg(
            *map(
                F.expr,
                ["max(problem) problem", "max(headers) headers", "sum(size) size"],
            )
        )
        .collect()
    )
    summaries.sort(key=lambda summary: summary.part)
    for summary in summaries:
        if summary.problem:
            raise InputError(
                f"{paths[summary.part]} is {summary.problem} in {tabs[summary.tab]}"
            )
    data_df = decoded_df.where("sheet_row > 0")
    profiles = _profile_columns(data_df)

    def build_table(tab: int) -> DataFrame:
        parts = [summary for summary in summaries if summary.tab == tab]
        headers = max((part.headers for part in parts), key=len)
        if any(part.headers != headers[: len(part.headers)] for part in parts):
            raise InputError(
                f"the parts of {location} differ in the columns of {tabs[tab]}"
            )
        row_offsets = [
            sum(part.size for part in parts[:index]) for index in range(len(parts))
        ]
        row_number = F.lit(row_offsets).cast("array<bigint>")[F.col("part")] + F.col(
            "sheet_row"
        )
        columns = [
            (ROW_NUMBER, row_number),
            *_infer_typed_columns(headers, profiles[tab]),
        ]
        names = unique_names([name for name, _ in columns])
        return (
            data_df.where(F.col("tab") == tab)
            .select(*(value for _, value in columns))
            .toDF(*names)
        )

    return {name: build_table(tab) for tab, name in enumerate(tabs)}


def _list_part_files(spark: SparkSession, location: str) -> list[str]:
    """List a workbook's part files in order, using the writer's naming convention."""
    folder, name = posixpath.split(location)
    if not SharedPath(spark, location).exists():
        raise InputError(f"there is no workbook {location}")
    if not (name_match := re.fullmatch(PART_PATTERN, name)):
        return [location]
    matches = (
        re.fullmatch(PART_PATTERN, sibling)
        for sibling in SharedPath(spark, folder).names()
    )
    parts = {
        int(match[2]): match[0]
        for match in matches
        if match and match[1] == name_match[1]
    }
    if missing := sorted(set(range(1, len(parts) + 1)) - parts.keys()):
        raise InputError(f"part {missing[0]} of {location} is missing")
    return [f"{folder}/{parts[part_number]}" for part_number in sorted(parts)]


def _read_tab_names(paths: Sequence[str]) -> list[str]:
    names_by_part = []
    for path in paths:
        fs, fs_path = arrow_location(path)
        with fs.open_input_file(fs_path) as workbook:
            try:
                with xlsx.blaming_the_file():
                    names_by_part.append(xlsx.read_tab_names(workbook))
                    is_continued = ZipFile(workbook).comment == CONTINUATION_NOTICE
            except xlsx.UnreadableWorkbookError as error:
                raise InputError(f"{path} is {error}") from error
        if names_by_part[-1] != names_by_part[0]:
            raise InputError(f"{path} has other sheets than {paths[0]}")
    if is_continued:
        raise InputError(f"the part that continues {paths[-1]} is missing")
    return names_by_part[0]


def _decode_tabs(
    spark: SparkSession, paths: Sequence[str], tab_count: int
) -> DataFrame:
    """Decode and materialize every ``part`` and ``tab``. ``sheet_row`` numbers data rows from 1.

    Both the header and a final status row, holding the tab's ``size`` and any ``problem``, use 0.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            part, tab = divmod(task_id, tab_count)
            fs, path = arrow_location(paths[part])
            with fs.open_input_file(path) as workbook:
                yield from _iter_rows_with_status(workbook, part, tab)

    tasks_df = spark.range(len(paths) * tab_count, numPartitions=len(paths) * tab_count)
    return materialize(
        tasks_df.mapInArrow(decode_partition, from_arrow_schema(_DECODED_SCHEMA)), "tab"
    )


def _iter_rows_with_status(
    workbook: pa.NativeFile, part: int, tab: int
) -> Iterator[pa.RecordBatch]:
    def read_batches() -> Iterator[pa.RecordBatch]:
        with xlsx.blaming_the_file():
            yield from read_non_empty_rows(*xlsx.open_tab(workbook, tab))

    def build_batch(start_row: int, count: int, **columns) -> pa.RecordBatch:
        columns["sheet_row"] = np.arange(start_row, start_row + count)
        columns |= {"part": np.full(count, part), "tab": np.full(count, tab)}
        arrays = [
            columns.get(field.name, pa.nulls(count, field.type))
            for field in _DECODED_SCHEMA
        ]
        return pa.record_batch(arrays, _DECODED_SCHEMA)

    rows_read, error_message = 0, None
    try:
        for batch in read_batches():
            yield build_batch(
                rows_read, len(batch), texts=batch["texts"], numbers=batch["numbers"]
            )
            rows_read += len(batch)
    except xlsx.UnreadableWorkbookError as error:
        error_message = str(error)
    yield build_batch(0, 1, size=[max(rows_read - 1, 0)], problem=[error_message])


def _profile_columns(df: DataFrame) -> Mapping[int, Mapping[int, Row]]:
    """Count cell types by tab and column index.

    Each profile counts text cells (``texts``), text cells at the length limit (``full``), numeric
    cells (``numbers``) and integer cells (``whole``).
    """
    text = F.col("cell.texts")
    number = F.col("cell.numbers")
    utf16_units = F.octet_length(F.encode(text, "UTF-16BE")) / 2
    is_at_limit = F.when(
        F.octet_length(text) > 32_000, utf16_units >= xlsx.MAX_CELL_UNITS - 1
    )
    counts_df = (
        df.select(
            "tab", F.posexplode(F.arrays_zip("texts", "numbers")).alias("place", "cell")
        )
        .where(text.isNotNull() | number.isNotNull())
        .groupBy("tab", "place")
        .agg(
            F.count_if(number.isNull()).alias("texts"),
            F.count(number).alias("numbers"),
            F.count_if((F.rint(number) == number) & (F.abs(number) <= 2**53)).alias(
                "whole"
            ),
            F.count_if(is_at_limit).alias("full"),
        )
    )
    profiles = defaultdict(dict)
    for profile in counts_df.collect():
        profiles[profile.tab][profile.place] = profile
    return profiles


def _infer_typed_columns(
    headers: Sequence[str | None], profiles: Mapping[int, Row]
) -> list[tuple[str, Column]]:
    """Return each column's name and typed expression, merging overflow columns.

    ``NAME_2`` is treated as overflow only if ``NAME`` has at least as many cells at the length
    limit as ``NAME_2`` has text cells.
    """
    header_by_index = {index: header for index, header in enumerate(headers) if header}
    columns, expected_overflow = [], {}
    for index in sorted(header_by_index.keys() | profiles.keys()):
        name, profile = header_by_index.get(index) or xlsx.column_letters(
            index
        ), profiles.get(index, _EMPTY_PROFILE)
        base_name, indices = expected_overflow.pop(name, (name, []))
        if (
            not indices
            or profile.numbers
            or profile.texts > profiles.get(indices[-1], _EMPTY_PROFILE).full
        ):
            columns.append((base_name := name, indices := []))
        indices.append(index)
        if not profile.numbers:
            expected_overflow[f"{base_name}_{len(indices) + 1}"] = base_name, indices
    return [
        (name, _build_typed_column(indices, profiles.get(indices[0], _EMPTY_PROFILE)))
        for name, indices in columns
    ]


def _build_typed_column(indices: Sequence[int], profile: Row) -> Column:
    base_index, *overflow_indices = indices
    number = F.get("numbers", base_index)
    if profile.numbers and not profile.texts:
        data_type = "bigint" if profile.whole == profile.numbers else "double"
        return F.nanvl(number, F.lit(None)).cast(data_type)
    overflow_text = F.concat_ws(
        "", *(F.get("texts", index) for index in overflow_indices)
    )
    return F.concat(_as_text(F.get("texts", base_index), number), overflow_text)


def _as_text(text: Column, number: Column) -> Column:
    return F.when(number.isNull(), text).when(~F.isnan(number), number_as_text(number))
