"""Read XLSX files from a ``content`` column, decoding them in parallel on the executors.

Each task emits a block of rows as soon as it is decoded, so it never buffers a whole sheet.
Corruption may only surface at the end of a file; a final error row then invalidates earlier blocks.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from workhorizon.execution import materialize, ensure_parallelism
from workhorizon.functions.text import number_as_text, trimmed
from workhorizon.operators.joins import join_computed_lookup
from workhorizon.operators.reshape import YEAR_PATTERN
from workhorizon.sources import xlsx

# Flush thresholds for a block: row count, and combined number of cells and characters.
ROWS_PER_BLOCK = 2000
BLOCK_SIZE = 1 << 20

_ROW_TYPE = pa.struct(
    {
        "sheet_row": pa.int32(),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.float64()),
    }
)
BLOCK_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "voids": pa.bool_(),
        "header": _ROW_TYPE,
        "rows": pa.list_(_ROW_TYPE),
    }
)


def read_blocks(
    files_df: DataFrame, header_row: int, with_rows: bool = True
) -> DataFrame:
    """Read each workbook's first sheet as one or more blocks of the ``rows`` below its ``headers``.

    The file's other columns are passed through to every block. If a file cannot be fully read, its
    last row has the error in ``problem`` and no data, with ``voids`` set if any blocks preceded it.
    """
    passthrough_fields = [field for field in files_df.schema if field.name != "content"]
    schema = StructType(passthrough_fields + from_arrow_schema(BLOCK_SCHEMA).fields)
    decode = partial(_decode_files, header_row=header_row, with_rows=with_rows)
    headers = F.zip_with("header.texts", "header.numbers", cell_text)
    return (
        files_df.mapInArrow(decode, schema)
        .withColumn("headers", headers)
        .drop("header")
    )


def cell_text(text: Column, number: Column) -> Column:
    return F.coalesce(trimmed(text), number_as_text(number))


def is_year(header: Column) -> Column:
    return header.rlike(rf"^{YEAR_PATTERN}\z")


def read_year_rows(
    files_df: DataFrame, fields: Sequence[str], header_row: int
) -> DataFrame:
    """Read each first sheet's non-empty rows as ``fields`` plus ``values`` by sorted ``years``.

    Headers are matched to fields ignoring case and non-letters; the leftmost duplicate is used.
    ``found`` lists the fields present in the file. An unreadable or empty file still produces a
    row, with a null ``sheet_row``, so a single pass returns both the data and the file's status.
    The result is materialized, so reusing it does not decode the files again.
    """
    files_df = ensure_parallelism(files_df).withColumn(
        "_file", F.monotonically_increasing_id()
    )
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    header_keys = F.transform(
        "headers", lambda header: F.lower(F.regexp_replace(header, r"\P{L}", ""))
    )
    field_keys = F.lit([field.replace("_", "") for field in fields])
    year_headers = F.array_sort(F.array_distinct(F.filter("headers", is_year)))

    def find_indices(names: Column, headers: Column) -> Column:
        return F.transform(
            names, lambda name: F.array_position(headers, name).cast("int") - 1
        )

    def has_content(row: Column) -> Column:
        has_number = F.exists(row["numbers"], lambda number: number.isNotNull())
        return has_number | F.exists(
            row["texts"], lambda text: trimmed(text).isNotNull()
        )

    def get_text_at(index: Column) -> Column:
        return cell_text(F.get("texts", index), F.get("numbers", index))

    blocks_df = read_blocks(files_df, header_row).withColumns(
        {
            "places": find_indices(field_keys, header_keys),
            "year_places": find_indices(year_headers, F.col("headers")),
            "years": year_headers.cast("array<int>"),
        }
    )
    found_fields = F.filter(
        F.lit(list(fields)), lambda _, index: F.col("places")[index] >= 0
    )
    return _drop_invalid_file_rows(
        blocks_df.withColumn("found", found_fields)
        .select("*", F.inline_outer(F.filter("rows", has_content)))
        .select(
            *passthrough_cols,
            "problem",
            "voids",
            "found",
            "sheet_row",
            *(
                get_text_at(F.col("places")[index]).alias(field)
                for index, field in enumerate(fields)
            ),
            "years",
            F.transform("year_places", lambda index: F.get("numbers", index)).alias(
                "values"
            ),
        )
    )


def iter_row_blocks(rows: Iterable[xlsx.Row], header_row: int) -> Iterator[dict]:
    """Yield the rows below the header in bounded blocks, always with a final one at end of input."""
    header, block, size = (header_row, [], []), [], 0
    for row in rows:
        if row[0] == header_row:
            header = row
        elif row[0] > header_row:
            if len(block) == ROWS_PER_BLOCK or size > BLOCK_SIZE:
                yield {"header": header, "rows": block}
                block, size = [], 0
            block.append(row)
            size += len(row[1]) + sum(map(len, filter(None, row[1])))
    yield {"header": header, "rows": block}


def iter_blocks_with_status(
    file_row: pa.RecordBatch, blocks: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    """Lazily yield each block with the file's columns, then an error row if reading fails."""

    def iter_checked_blocks() -> Iterator[dict]:
        with xlsx.blaming_the_file():
            yield from blocks

    def add_file_columns(block: dict) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pylist([block], BLOCK_SCHEMA)
        return pa.record_batch(
            file_row.columns + batch.columns, file_row.schema.names + BLOCK_SCHEMA.names
        )

    has_blocks = False
    try:
        for block in iter_checked_blocks():
            yield add_file_columns(block)
            has_blocks = True
    except xlsx.UnreadableWorkbookError as error:
        yield add_file_columns({"problem": str(error), "voids": has_blocks})


def _decode_files(
    batches: Iterator[pa.RecordBatch], header_row: int, with_rows: bool
) -> Iterator[pa.RecordBatch]:
    def iter_workbook_blocks(workbook: IO[bytes]) -> Iterator[dict]:
        rows = xlsx.parse_rows(*xlsx.open_tab(workbook, 0))
        selected_rows = (
            rows if with_rows else (row for row in rows if row[0] == header_row)
        )
        yield from iter_row_blocks(selected_rows, header_row)

    for batch in batches:
        file_metadata = batch.drop_columns("content")
        for index, content in enumerate(batch["content"].fill_null(b"")):
            blocks = iter_workbook_blocks(pa.BufferReader(content.as_buffer()))
            yield from iter_blocks_with_status(file_metadata.slice(index, 1), blocks)


def _drop_invalid_file_rows(df: DataFrame) -> DataFrame:
    """Materialize decoded rows, keeping only the error row of each invalidated ``_file``."""
    rows_df = materialize(df)
    invalid_df = rows_df.where("voids").selectExpr("_file", "string(NULL) AS problem")
    if not invalid_df.isEmpty():
        rows_df = join_computed_lookup(
            rows_df, invalid_df, invalid_df.columns, "left_anti"
        )
    return rows_df.drop("_file", "voids")
