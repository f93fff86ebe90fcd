"""Write tables as XLSX workbooks, parallelizing both across and within workbooks.

Runs of consecutive rows are distributed to tasks, which sort, render and compress them. Only the
compressed segments are then shuffled by workbook, so that one task can copy them into each file.
"""

import json
import re
from collections.abc import Iterator
from functools import cache, partial, reduce
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from typing import IO
from uuid import uuid4
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workhorizon.execution import (
    materialize,
    reads_alike,
    materialize_if_needed,
    shuffle_partitions,
)
from workhorizon.functions.aggregates import sum_skip_missing
from workhorizon.functions.columns import as_column
from workhorizon.functions.text import snake_case_name
from workhorizon.sources import xlsx
from workhorizon.sources.files import SharedPath, arrow_location
from workhorizon.sources.workbook_markup import (
    Tabs,
    split_long_text_columns,
    render_header_markup,
    add_row_markup,
)
from workhorizon.sources.zip_segments import (
    ZipMember,
    DeflateSegment,
    deflate,
    write_zip,
)

DATA_ROWS_PER_TAB = xlsx.MAX_ROWS - 1
ROWS_PER_RUN = 5000
# Matches a file name, capturing the prefix shared by a workbook's parts and the part number.
PART_PATTERN = r"(.*-[0-9a-f]{24})-([0-9]+)\.xlsx"
# ZIP comment set on every part except the last.
CONTINUATION_NOTICE = b"Continued in the next part."

_RUN_KEYS = ["_key", "_part", "_tab", "_run"]
_SEGMENT_SCHEMA = """key string, part int, tab int, line int, width int,
    deflated binary, crc bigint, size bigint"""
_DEFAULT_KEY = "all"
_NOTICE_TAB = -1
_CHUNK_BYTES = 1 << 20


def write_workbooks(
    rows: DataFrame,
    tabs: Tabs,
    key: str | None,
    number: str,
    folder: str,
    rows_per_tab: int = DATA_ROWS_PER_TAB,
) -> DataFrame:
    """Write one workbook per non-null ``key`` and return each file's key, ``part`` and ``file_name``.

    Without a key, exactly one workbook is written and the key column is named ``workbook``. The
    ``tab`` column assigns each row to a tab, and ``tabs`` lists each tab's columns. Every file
    contains all tabs, even empty ones. ``number`` names the column holding the 1-based row number
    within each key and tab. Rows beyond ``rows_per_tab`` overflow into additional parts, and text
    beyond the cell limit into additional columns. Every part except the last has a continuation
    notice, so readers can detect a missing final file.
    """
    for name in tabs:
        if not re.fullmatch(rf"[^][\\/?*:]{{1,{xlsx.MAX_TAB_NAME_LENGTH}}}", name):
            raise ValueError(f"{name!r} cannot be the name of a tab")
    if not 0 < rows_per_tab <= DATA_ROWS_PER_TAB:
        raise ValueError(
            f"a tab holds between 1 and {DATA_ROWS_PER_TAB} rows below its header"
        )
    spark = rows.sparkSession
    target = SharedPath(rows.sparkSession, folder)
    target.make_folder()
    row_offset = F.col(number) - 1
    positioned_df = (
        rows if reads_alike(rows) else materialize_if_needed(rows)
    ).withColumns(
        {
            "_key": F.col(key).cast("string") if key else F.lit(_DEFAULT_KEY),
            "_part": (F.floor(row_offset / rows_per_tab) + 1).cast("int"),
            "_tab": F.array_position(F.lit(list(tabs)), F.col("tab")).cast("int") - 1,
            "_line": (row_offset % rows_per_tab + 2).cast("int"),
        }
    )
    segments_df = _add_continuation_notices(
        compressed_segments(positioned_df.dropna(subset="_key"), tabs)
    )
    if not key:
        # A placeholder past the last tab is never written, but ensures a file even for empty input.
        placeholder_df = spark.sql(
            f"SELECT '{_DEFAULT_KEY}' AS key, 1 AS part, {len(tabs)} AS tab"
        )
        segments_df = segments_df.unionByName(placeholder_df, allowMissingColumns=True)
    tab_window = Window.partitionBy("key", "part", "tab").orderBy("line")
    tab_window = tab_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    write_partition = partial(_write_files, folder=target.qualified(), tabs=tabs)
    written_df = (
        segments_df.repartition(shuffle_partitions(spark), "key", "part")
        .withColumn("tab_size", F.sum("size").over(tab_window))
        .withColumn("columns", F.max("columns").over(tab_window))
        .sortWithinPartitions("key", "part", "tab", "line")
        .mapInArrow(write_partition, "key string, part int, file_name string")
    )
    typed_key = F.col("key").cast(rows.schema[key].dataType if key else "string")
    return materialize(
        written_df.select(typed_key.alias(key or "workbook"), "part", "file_name")
    )


def compressed_segments(placed: DataFrame, tabs: Tabs) -> DataFrame:
    """Render positioned rows as XML and compress each run, recording the ``columns`` it uses."""
    placed, expanded_tabs = split_long_text_columns(placed, tabs)

    def get_row_width(tab: str) -> Column:
        overflow_columns = list(enumerate(expanded_tabs[tab], 1))[len(tabs[tab]) :]
        non_null_positions = (
            F.when(as_column(name).isNotNull(), pos)
            for pos, name in reversed(overflow_columns)
        )
        return F.coalesce(*non_null_positions, F.lit(len(tabs[tab])))

    runs_df = (
        placed.withColumn("_run", F.floor(F.col("_line") / ROWS_PER_RUN))
        .repartition(shuffle_partitions(placed.sparkSession), *_RUN_KEYS)
        .sortWithinPartitions("_key", "_part", "_tab", "_line")
    )
    widths = F.array(*map(get_row_width, tabs))[F.col("_tab")].alias("_width")
    rendered_df = add_row_markup(runs_df, expanded_tabs).select(
        *_RUN_KEYS, "_line", widths, "_markup"
    )
    layouts = F.from_json(
        F.lit(json.dumps(list(expanded_tabs.values()))), "array<array<string>>"
    )
    columns = F.slice(layouts[F.col("tab")], 1, F.col("width"))
    return rendered_df.mapInArrow(_compress_runs, _SEGMENT_SCHEMA).withColumn(
        "columns", columns
    )


def file_name(key: str, part: int) -> str:
    """Build a short, portable file name. The hash distinguishes keys that have the same slug."""
    slug = key if re.fullmatch("[0-9]+", key) else snake_case_name(key)
    return f"{slug[:48]}-{sha256(key.encode()).hexdigest()[:24]}-{part}.xlsx"


def compute_workbook_totals(files_df: DataFrame, column: str) -> DataFrame:
    """Read back each ``path`` and compute every tab's ``row_count`` and the ``total`` of a column.

    The XML was written by this module, so tasks only decompress it in chunks and Spark extracts
    the cell values with a regex.
    """
    paths_df = files_df.select("path").repartition(
        shuffle_partitions(files_df.sparkSession), "path"
    )
    chunks_df = paths_df.mapInArrow(
        partial(_unzip_files, column=column),
        "path string, tab_number int, tab string, letter string, markup string",
    )
    cell_pattern = F.concat(F.lit('<c r="'), "letter", F.lit('[0-9]+"><v>([^<]*)'))
    values = F.regexp_extract_all("markup", cell_pattern).cast("array<double>")
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    totals_df = chunks_df.groupBy("path", "tab_number", "tab").agg(
        (F.sum(F.regexp_count("markup", F.lit("</row>"))) - 1).alias("row_count"),
        sum_skip_missing(total).alias("total"),
    )
    return files_df.join(totals_df, "path")


def _add_continuation_notices(segments_df: DataFrame) -> DataFrame:
    """Emit an empty marker segment for the previous part wherever a tab continues in a new part."""
    starts_continuation = (F.col("part") > 1) & (F.col("line") == 2)
    is_notice = F.col("is_notice")
    notice_flags = F.when(starts_continuation, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    overrides = {
        "part": F.col("part") - is_notice.cast("int"),
        "tab": F.when(is_notice, _NOTICE_TAB).otherwise(F.col("tab")),
        "deflated": F.when(~is_notice, F.col("deflated")),
    }
    return (
        segments_df.withColumn("is_notice", F.explode(notice_flags))
        .withColumns(overrides)
        .drop(is_notice)
    )


def _compress_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_changes = (
            pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _RUN_KEYS
        )
        offsets = [
            0,
            *pc.add(pc.indices_nonzero(reduce(pc.or_, key_changes)), 1).to_pylist(),
        ]
        runs = pa.ListArray.from_arrays([*offsets, len(batch)], batch["_markup"])
        run_markup = pc.binary_join(runs, pa.scalar(b"", runs.type.value_type))
        positions = batch.select(["_key", "_part", "_tab", "_line"]).take(offsets)
        widths = np.maximum.reduceat(batch["_width"].to_numpy(), offsets)
        segments = map(
            pa.array, zip(*(deflate(markup.as_buffer()) for markup in run_markup))
        )
        names = ["key", "part", "tab", "line", "width", *DeflateSegment._fields]
        yield pa.record_batch([*positions.columns, widths, *segments], names)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, tabs: Tabs
) -> Iterator[pa.RecordBatch]:
    """Write each file to a hidden temporary path and rename it, so task retries are idempotent."""
    fs, path = arrow_location(folder)
    segments = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (key, part), file_segments in groupby(segments, itemgetter("key", "part")):
        name = file_name(key, part)
        temp_path = f"{path}/.{uuid4().hex}"
        first = next(file_segments)
        comment = CONTINUATION_NOTICE if first["tab"] == _NOTICE_TAB else b""
        data_segments = (
            segment
            for segment in chain([first], file_segments)
            if segment["tab"] != _NOTICE_TAB
        )
        with fs.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            write_zip(stream, _iter_zip_members(data_segments, tabs), comment)
        fs.move(temp_path, f"{path}/{name}")
        file_record = {
            "key": [key],
            "part": pa.array([part], pa.int32()),
            "file_name": [name],
        }
        yield pa.record_batch(file_record)


def _iter_zip_members(segments: Iterator[dict], tabs: Tabs) -> Iterator[ZipMember]:
    """Yield the ZIP members of one workbook file from its sorted segments."""
    package_parts, tab_paths = xlsx.build_package_parts(list(tabs))
    yield from (
        ZipMember(name, [_deflate_cached(text.encode())])
        for name, text in package_parts.items()
    )
    tab_groups = groupby(segments, itemgetter("tab", "tab_size", "columns"))
    next_group = next(tab_groups, None)
    for tab, (tab_path, columns) in enumerate(zip(tab_paths, tabs.values())):
        has_rows = next_group is not None and next_group[0][0] == tab
        (_, size, columns), rows = next_group if has_rows else ((tab, 0, columns), ())
        body = (
            DeflateSegment(row["deflated"], row["crc"], row["size"]) for row in rows
        )
        header, footer = map(
            _deflate_cached,
            (xlsx.TAB_START + render_header_markup(columns), xlsx.TAB_END),
        )
        yield ZipMember(tab_path, chain([header], body, [footer]), size)
        if has_rows:
            next_group = next(tab_groups, None)


@cache
def _deflate_cached(markup: bytes) -> DeflateSegment:
    return deflate(markup)


def _unzip_files(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for location in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = arrow_location(location)
        with fs.open_input_file(path) as workbook:
            for tab_number, (tab, stream) in enumerate(xlsx.open_tabs(workbook), 1):
                for letter, markup in _iter_row_chunks(stream, column):
                    chunk = pa.array([markup], pa.string())
                    yield pa.record_batch(
                        [
                            [location],
                            pa.array([tab_number], pa.int32()),
                            [tab],
                            [letter],
                            chunk,
                        ],
                        ["path", "tab_number", "tab", "letter", "markup"],
                    )


def _iter_row_chunks(tab: IO[bytes], column: str) -> Iterator[tuple[str, bytes]]:
    """Yield a tab's XML in chunks split at row boundaries, each with the letter of ``column``."""
    header_pattern = f'"([A-Z]+)1" t="inlineStr"><is><t>{re.escape(escape(column))}<'
    markup = tab.read(_CHUNK_BYTES)
    letter = re.search(header_pattern.encode(), markup)[1].decode()
    while markup:
        next_chunk = tab.read(_CHUNK_BYTES)
        end = max(markup.rfind(b"<row "), 0) if next_chunk else len(markup)
        yield letter, markup[:end]
        markup = markup[end:] + next_chunk
