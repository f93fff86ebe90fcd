"""Tests for distributed workbook export and import as tables. Corrupt files are synthetic."""

import zlib
from io import BytesIO
from math import inf, nan
from pathlib import Path
from zipfile import ZipFile

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import build_row_xml, build_workbook_from_xml
from tests.support import assert_rows_equal, rows_of
from tests.test_jobs import list_exported_files
from workhorizon.cli import main
from workhorizon.functions.aggregates import is_finite
from workhorizon.operators import ranking
from workhorizon.plans.forecast.export import with_line_numbers
from workhorizon.plans.forecast.passed_on import import_workbook, read_imported_figures
from workhorizon.plans.forecast.results import RESULTS
from workhorizon.sources import workbook_set, workbook_sink, zip_segments
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import InputError
from workhorizon.sources.workbook_set import WorkbookSet
from workhorizon.sources.workbook_sink import write_workbooks
from workhorizon.sources.workbook_tables import read_workbook
from workhorizon.sources.zip_segments import (
    ZipMember,
    deflate,
    combine_crc32,
    write_zip,
)

MAX_CELL_CHARS = 32_767


@given(st.binary(), st.binary(), st.integers(1, 3000))
def test_combine_crc32_matches_checksum_of_concatenated_bytes(prefix, chunk, repeats):
    suffix = chunk * repeats
    assert combine_crc32(zlib.crc32(prefix), deflate(suffix)) == zlib.crc32(
        prefix + suffix
    )


@pytest.mark.parametrize("zip64_from", [zip_segments.ZIP64_FROM, 60])
def test_segmented_zip_members_are_readable_in_python_and_java(
    spark, monkeypatch, zip64_from
):
    monkeypatch.setattr(zip_segments, "ZIP64_FROM", zip64_from)
    segments = {
        "long": [b"ab" * 900, b"", bytes(range(256))],
        "none": [],
        "short": [b"x"],
    }
    expected = {name: b"".join(chunks) for name, chunks in segments.items()}
    buffer = BytesIO()
    write_zip(
        buffer,
        (ZipMember(n, map(deflate, segments[n]), len(expected[n])) for n in segments),
    )
    assert {name: ZipFile(buffer).read(name) for name in segments} == expected
    commons = spark._jvm.org.apache.commons.compress
    channel = commons.utils.SeekableInMemoryByteChannel(buffer.getvalue())
    java_zip = commons.archivers.zip.ZipFile(channel)
    assert {
        n: java_zip.getInputStream(java_zip.getEntry(n)).readAllBytes()
        for n in segments
    } == expected


def test_large_worksheet_is_compressed_across_partitions(spark, tmp_path, monkeypatch):
    compress = workbook_sink.compressed_segments
    segment_dfs = []

    def compress_spy(*args):
        segment_dfs.append(compress(*args))
        return segment_dfs[-1]

    monkeypatch.setattr(workbook_sink, "ROWS_PER_RUN", 100)
    monkeypatch.setattr(workbook_sink, "compressed_segments", compress_spy)
    df = spark.range(1, 4001).selectExpr("'hot' AS area", "'all' AS tab", "id")
    write_workbooks(df, {"all": ["id"]}, "area", "id", str(tmp_path))
    sizes = [
        size
        for _, size in segment_dfs[0]
        .groupBy(F.spark_partition_id())
        .sum("size")
        .collect()
    ]
    assert max(sizes) < 0.3 * sum(sizes)
    (file,) = tmp_path.iterdir()
    rows = brute_force.read_worksheets(file.read_bytes())["all"].values()
    assert [row["A"] for row in rows] == ["id", *range(1, 4001)]


def test_cell_and_row_overflow_is_split_on_write_and_merged_on_read(spark, tmp_path):
    texts = [
        "a" * MAX_CELL_CHARS,
        "é" * (MAX_CELL_CHARS - 1) + "😀\ufffe<" + "😀" * 20_000,
        "007",
        "",
        None,
    ]
    rows = [
        (n, text, "b" * (MAX_CELL_CHARS + 1) * (n == 1), n / 2)
        for n, text in enumerate(texts, 1)
    ]
    df = spark.createDataFrame(
        rows, "line int, title string, note string, value double"
    )
    tabs = {"idle": ["title"], "used": df.columns}
    write_workbooks(
        df.withColumn("tab", F.lit("used")), tabs, None, "line", str(tmp_path), 2
    )
    files = sorted(tmp_path.iterdir())
    first_part, second_part, _ = (
        brute_force.read_worksheets(file.read_bytes())["used"] for file in files
    )
    assert list(first_part[1].values()) == [*df.columns, "title_2", "title_3", "note_2"]
    expected_chunks = [
        "é" * (MAX_CELL_CHARS - 1),
        "😀_xFFFE_<" + "😀" * 16_381,
        "😀" * 3619,
    ]
    assert [first_part[3][letter] for letter in "BEF"] == expected_chunks
    assert list(second_part[1].values()) == df.columns

    loaded = read_workbook(spark, str(files[0]))
    assert loaded["used"].columns == ["row_number", *df.columns]
    assert_rows_equal(loaded["used"], [(row[0], *row) for row in rows])
    assert (loaded["idle"].columns, loaded["idle"].count()) == (
        ["row_number", "title"],
        0,
    )

    (tmp_path / "some").mkdir()
    for file in files[::2]:
        (tmp_path / "some" / file.name).write_bytes(file.read_bytes())
    with pytest.raises(InputError, match="part 2 of .* is missing"):
        read_workbook(spark, str(tmp_path / "some" / files[0].name))


def test_rejects_missing_last_part_but_accepts_workbook_at_row_limit(spark, tmp_path):
    row_counts = {("long", "a"): 5, ("long", "b"): 3, ("full", "a"): 2}
    rows = [(*key, n + 1) for key, count in row_counts.items() for n in range(count)]
    df = spark.createDataFrame(rows, "area string, tab string, id int")
    write_workbooks(
        df, {"a": ["id"], "b": ["id"]}, "area", "id", str(tmp_path / "all"), 2
    )
    full_file, *parts = sorted((tmp_path / "all").iterdir())
    assert [bool(ZipFile(file).comment) for file in (full_file, *parts)] == [
        False,
        True,
        True,
        False,
    ]
    assert [tab.count() for tab in read_workbook(spark, str(full_file)).values()] == [
        2,
        0,
    ]
    assert [tab.count() for tab in read_workbook(spark, str(parts[1])).values()] == [
        5,
        3,
    ]

    copies = {
        parts[0].name: parts[0],
        parts[1].name: parts[1],
        "renamed.xlsx": parts[0],
    }
    for name, original in copies.items():
        (tmp_path / name).write_bytes(original.read_bytes())
        with pytest.raises(
            InputError, match=f"the part that continues .*{name} is missing"
        ):
            read_workbook(spark, str(tmp_path / name))


def test_infers_schema_of_external_workbook(spark, tmp_path):
    rows_xml = (
        build_row_xml(
            2, ["code", "code_2", "Row_Number", "a.b", None, "mixed", 2030, "CODE"]
        )
        + build_row_xml(3, ["07", "x", 1, 0.5, 9, "#NUM!"])
        + '<row r="4"><c r="A4" s="1"/></row>'
        + '<row r="7"><c t="s"><v>0</v></c><c r="C7"><v>2.0</v></c><c t="e"><v>#N/A</v></c>'
        '<c r="F7"><v>12</v></c><c r="H7" t="e"><v>#REF!</v></c></row>'
    )
    (tmp_path / "book.xlsx").write_bytes(
        build_workbook_from_xml(rows_xml, "<si><t> 1 </t></si>")
    )
    loaded = import_workbook(spark, str(tmp_path / "book.xlsx"))
    assert list(loaded) == ["about", "data"] and spark.table("About").isEmpty()
    assert spark.table("Data").schema.simpleString() == (
        "struct<row_number:bigint,code:string,code_2:string,Row_Number_2:bigint,a.b:double,"
        "E:bigint,mixed:string,2030:string,CODE_2_2:double>"
    )
    assert_rows_equal(
        spark.table("Data"),
        [
            (1, "07", "x", 1, 0.5, 9, "#NUM!", None, None),
            (2, " 1 ", None, 2, None, None, "12", None, None),
        ],
    )


def test_unreadable_workbook_raises_clear_error_without_writing_output(spark, tmp_path):
    contents = {
        "page": b"<html>",
        "torn": build_workbook_from_xml(build_row_xml(1, ["a"]) + "<row>"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
        with pytest.raises(InputError, match=f"{name} is not a readable workbook"):
            import_workbook(spark, str(tmp_path / name), str(tmp_path / "out"))
    with pytest.raises(SystemExit, match="there is no workbook"):
        main(["load", str(tmp_path / "absent"), str(tmp_path / "out")])
    assert TableFolder(spark, str(tmp_path / "out")).version == 0


def test_results_round_trip_through_all_areas_workbook(spark, awkward_folder, tmp_path):
    results_dir, export_dir, tables_dir = (
        str(tmp_path / name) for name in ("results", "books", "tables")
    )
    main(["preprocess", awkward_folder, results_dir])
    main(["export", results_dir, export_dir, "--all-areas"])
    (workbook,) = list_exported_files(export_dir)
    main(["load", str(workbook), tables_dir])
    saved_results = TableFolder(spark, results_dir)
    for result in RESULTS:
        expected_df = saved_results.read(result.saved_as).replace(
            [nan, inf, -inf], None, "value"
        )
        assert spark.table(result.tab).columns == ["row_number", *expected_df.columns]
        assert_rows_equal(
            spark.table(result.tab).drop("row_number"), rows_of(expected_df)
        )
    imported_df = read_imported_figures(TableFolder(spark, tables_dir)).orderBy(
        "row_number"
    )
    rates = [row.value for row in imported_df.filter("sheet = 'cagr_teer'").collect()]
    finite_count = saved_results.read("cagr_teer").filter(is_finite("value")).count()
    assert 0 < finite_count < len(rates) and rates[:finite_count] == sorted(
        rates[:finite_count]
    )
    by_area_df = imported_df.filter("sheet = 'cagr_all'")
    sort_keys = rows_of(by_area_df.select(F.isnull("area"), "area", "position"))
    assert sort_keys == sorted(sort_keys) and sort_keys[-1][0]


@pytest.mark.parametrize(
    "step", [(DataFrameWriter, "csv"), (workbook_set, "arrow_location")]
)
def test_index_stays_consistent_when_export_is_interrupted(
    spark, tmp_path, monkeypatch, step
):
    workbooks = WorkbookSet(spark, str(tmp_path))

    def export(area):
        df = spark.range(1, 2).select(
            "id", F.lit(area).alias("area"), F.lit("all").alias("tab")
        )
        workbooks.replace(
            lambda folder: write_workbooks(df, {"all": ["id"]}, "area", "id", folder)
        )

    def assert_index_matches(*areas):
        entries = workbooks.files().collect()
        assert [file.area for file in entries] == list(areas)
        assert [
            Path(f.path.removeprefix("file:")) for f in entries
        ] == list_exported_files(tmp_path)

    def interrupt(*_, **__):
        raise KeyboardInterrupt

    export('Say "a",\nb')
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(*step, interrupt)
        export("Stopped")
    assert_index_matches('Say "a",\nb')
    export(F.lit(None).cast("string"))
    assert_index_matches()


def test_line_numbers_derive_from_positions_unless_positions_have_gaps(
    spark, monkeypatch, writes
):
    monkeypatch.setattr(ranking, "ROWS_PER_SUBTOTAL", 2)
    row_counts = {"": 3, "A": 200, "B": 1, "é": 4, None: 2}
    keys_by_tab = {
        "cagr_all": [
            (area, n + 1) for area, count in row_counts.items() for n in range(count)
        ],
        "employment_all": [("A", 2), ("A", 5), ("B", 1)],
    }
    expected = [
        (tab, *key, n)
        for tab, keys in keys_by_tab.items()
        for n, key in enumerate(keys, 1)
    ]
    df = spark.createDataFrame(
        expected[::-1], "tab string, area string, position int, line int"
    )
    blank_cols = dict.fromkeys(["component", "value", "broad", "teer"], F.lit(""))
    assert_rows_equal(
        with_line_numbers(df.drop("line").withColumns(blank_cols)).drop(*blank_cols),
        expected,
    )
    assert max(spark.read.parquet(path).count() for path in writes) < 10
