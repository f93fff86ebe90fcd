"""Reading and writing XLSX and CSV. The damaged files here are made up for the test."""

import tracemalloc
from io import BytesIO
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import (
    append_rows,
    build_release_file_rows,
    build_row_xml,
    build_workbook,
    build_workbook_from_xml,
)
from tests.support import assert_rows_equal, rows_of
from workhorizon.plans.forecast.inputs import read_input
from workhorizon.plans.releases.ingest import (
    clean_headers,
    ingest_lookup_files,
    ingest_workbooks,
)
from workhorizon.sources import xlsx
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.workbook_sink import compute_workbook_totals, write_workbooks
from workhorizon.sources.workbooks import (
    ROWS_PER_BLOCK,
    iter_row_blocks,
    read_blocks,
    read_year_rows,
)


def test_ingests_all_cell_types(spark, tmp_path):
    header = [
        "NOC:",
        " GEOGRAPHIC_area",
        2031,
        " 2030 ",
        "noc",
        "2031",
        "1999",
        "20300",
    ]
    shared_strings = (
        "<si><r><t> Hill &amp;</t></r><r><t> Dale\t</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        build_row_xml(3, ["NOC", 2040])
        + build_row_xml(4, header)
        + '<row r="5"><c r="A5"><v>65100</v></c><c r="B5" t="s"><v>0</v></c>'
        '<c r="C5"><f>1+1</f><v>2</v></c><c r="D5" t="e"><v>#N/A</v></c>'
        '<c r="E5"><v>9</v></c><c r="F5"><v>9</v></c></row>'
        '<row><c t="str"><v>a_x000D_b</v></c><c/><c t="b"><v>1</v></c><c><v>-1.5E2</v></c></row>'
        '<row r="7"><c r="A7" s="3"/></row>'
        + build_row_xml(8, [" "])
        + '<row r="10"><c r="AA10"><v>1</v></c></row>'
    )
    append_rows(
        tmp_path,
        "release_files",
        build_release_file_rows(
            1, {"a.xlsx": build_workbook_from_xml(rows_xml, shared_strings)}
        ),
    )
    cells_df = ingest_workbooks(spark, str(tmp_path))
    assert_rows_equal(
        cells_df.select(
            "sheet_row", "year", "noc", "geographic_area", "industry", "value"
        ),
        [
            (5, 2030, "65100", "Hill & Dale", None, None),
            (5, 2031, "65100", "Hill & Dale", None, 2.0),
            (6, 2030, "a\rb", None, None, -150.0),
            (6, 2031, "a\rb", None, None, None),
            (10, 2030, None, None, None, None),
            (10, 2031, None, None, None, None),
        ],
    )


def test_unreadable_workbooks_are_rejected_with_reason(spark, tmp_path):
    multi_block_xml = build_row_xml(4, [2030]) + "".join(
        build_row_xml(n, [n]) for n in range(5, 6 + ROWS_PER_BLOCK)
    )
    corrupt_files = {
        "empty.xlsx": b"",
        "page.xlsx": b"<html>Session expired</html>",
        "short.xlsx": build_workbook([2030], [[1]])[:-40],
        "ends badly.xlsx": build_workbook_from_xml(multi_block_xml + "<row>"),
        "lost string.xlsx": build_workbook_from_xml(
            '<row r="4"><c t="s"><v>5</v></c></row>'
        ),
    }
    valid_files = {
        "long.xlsx": build_workbook_from_xml(multi_block_xml),
        "bare.xlsx": build_workbook([], []),
        "a.txt": b"",
    }
    append_rows(
        tmp_path,
        "release_files",
        build_release_file_rows(1, corrupt_files | valid_files),
    )
    cells_df = ingest_workbooks(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows_equal(
        cells_df.groupBy("file_name").count(), [("long.xlsx", ROWS_PER_BLOCK + 1)]
    )
    rejected = TableFolder(spark, str(tmp_path / "out")).read("bad_workbooks").collect()
    assert sorted(row.file_name for row in rejected) == sorted(corrupt_files)
    assert all(row.reason.startswith("not a readable workbook") for row in rejected)


def numbered_rows(count, cell=None):
    return build_row_xml(4, [2030]) + "".join(
        build_row_xml(5 + n, [cell or n]) for n in range(count)
    )


def test_late_corruption_invalidates_only_blocks_of_affected_file(spark, either_join):
    rows_xml = numbered_rows(3 * ROWS_PER_BLOCK)
    valid_workbook = build_workbook_from_xml(rows_xml)
    wrong_checksum = valid_workbook.replace(b">5990<", b">5999<")
    contents = [
        build_workbook_from_xml(rows_xml + "<row>"),
        wrong_checksum,
        valid_workbook,
        None,
    ]
    files_df = spark.createDataFrame(
        [("same", c) for c in contents], "name string, content binary"
    )
    block_statuses = (
        read_blocks(files_df.limit(1), 4).select(F.size("rows"), "voids").collect()
    )
    assert block_statuses == [(ROWS_PER_BLOCK, None)] * 2 + [(None, True)]
    decoded_df = read_year_rows(files_df, ["noc"], 4)
    assert_rows_equal(
        decoded_df.groupBy(F.isnull("problem"), F.isnull("sheet_row")).count(),
        [(True, False, 3 * ROWS_PER_BLOCK), (False, True, 3)],
    )


@pytest.mark.parametrize(
    ("count", "cell"), [(5000, None), (100, "x" * 30_000)], ids=type
)
def test_decoding_memory_does_not_grow_with_sheet_size(count, cell):
    def measure_peak_memory(row_count):
        content = BytesIO(build_workbook_from_xml(numbered_rows(row_count, cell)))
        tracemalloc.start()
        blocks = iter_row_blocks(
            xlsx.parse_rows(*xlsx.open_tab(content, 0)), header_row=4
        )
        decoded_count, (_, peak_bytes) = (
            sum(len(b["rows"]) for b in blocks),
            tracemalloc.get_traced_memory(),
        )
        tracemalloc.stop()
        assert decoded_count == row_count
        return peak_bytes

    assert measure_peak_memory(8 * count) < 1.2 * measure_peak_memory(count)


def test_clean_headers_preserves_positions_and_suffixes_duplicates(spark, tmp_path):
    header = ["Note", None, " note ", 2030, "2031", 1999, " ", "NOTE!", "Note 2", 2030]
    files = {
        "a.xlsx": build_workbook(header, [[1]]),
        "b.xlsx": b"",
        "c.xlsx": build_workbook([], []),
    }
    append_rows(tmp_path, "release_files", build_release_file_rows(1, files))
    assert_rows_equal(
        clean_headers(spark, str(tmp_path)).drop("file_id"),
        [
            (1, "Note", False, "note"),
            (3, "note", False, "note_2"),
            (4, "2030", True, "2030"),
            (5, "2031", True, "2031"),
            (6, "1999", False, "x1999"),
            (8, "NOTE!", False, "note_3"),
            (9, "Note 2", False, "note_2_2"),
            (10, "2030", True, "2030_2"),
        ],
    )


def test_escaped_surrogates_decode_without_error(spark):
    content = build_workbook(["a _xD83D__xDE00_", "half _xD83D_"], [[1]])
    blocks_df = read_blocks(spark.createDataFrame([(content,)], "content binary"), 4)
    assert_rows_equal(
        blocks_df.select("headers", "problem"), [(["a 😀", "half \ufffd"], None)]
    )


MESSY_CSV = (
    '﻿note,broad,broad_num\r\n\r\nx,"Say ""a"",\nthen b", 07\t\r\n,NA,1\r\nshort\r\n,NA,1,extra'
).encode()
MESSY_CSV_RECORDS = [("07", 'Say "a",\nthen b'), ("1", None), (None, None), ("1", None)]


def test_lookup_ingestion_keeps_codes_as_strings_and_rejects_invalid_files(
    spark, tmp_path
):
    files = {
        "noc_broad.csv": MESSY_CSV,
        "noc_teer.csv": b"teer_num,teer\n1,\xff",
        "a.csv": b"x",
    }
    later_files = {
        "industry_mapping.csv": b"industry_name\nMining",
        "noc_teer.csv": b"",
    }
    later_files["noc_broad.csv"] = b"broad_num,broad\n"
    append_rows(
        tmp_path,
        "release_files",
        build_release_file_rows(1, files)
        + build_release_file_rows(1, later_files, delivery=1),
    )
    records_df = ingest_lookup_files(spark, str(tmp_path), str(tmp_path / "out"))
    expected = [(number, *record) for number, record in enumerate(MESSY_CSV_RECORDS, 1)]
    assert_rows_equal(records_df.select("record_number", "code", "label"), expected)
    assert_rows_equal(
        TableFolder(spark, str(tmp_path / "out"))
        .read("bad_lookups")
        .select("file_name", "reason"),
        [
            ("noc_teer.csv", "not UTF-8 text"),
            ("noc_teer.csv", "lacks the column(s) teer_num, teer"),
            ("industry_mapping.csv", "lacks the column(s) aggregate_industry"),
        ],
    )


def test_lookup_read_from_disk_matches_ingested_records(spark, tmp_path):
    (tmp_path / "noc_broad.csv").write_bytes(MESSY_CSV)
    assert_rows_equal(read_input(spark, str(tmp_path), "noc_broad"), MESSY_CSV_RECORDS)


def test_text_and_numbers_round_trip(spark, tmp_path):
    texts = [
        " padded\t",
        "a\r\nb",
        "<&>\"'",
        "\x00\x1f_x0041__x005F_￿",
        "😀職",
        "",
        None,
        "7",
    ]
    numbers = [0.1, -1e-300, 1.7e308, 12345678.9, nan, inf, None, -inf]
    rows = [("k", n, *cells) for n, cells in enumerate(zip(texts, numbers), 1)]
    df = spark.createDataFrame(rows, "key string, line int, text string, figure double")
    export_dir = str(tmp_path / "100% of it")
    export_df = df.withColumn("tab", F.lit("A & B"))
    files_df = write_workbooks(
        export_df, {"A & B": ["text", "figure"]}, "key", "line", export_dir
    )
    blocks_df = read_blocks(
        spark.read.format("binaryFile").load(export_dir).select("content"), 1
    )
    assert_rows_equal(blocks_df.select("headers"), [(["text", "figure"],)])
    paths_df = files_df.select(
        F.concat(F.lit(f"file:{export_dir}/"), "file_name").alias("path")
    )
    assert_rows_equal(
        compute_workbook_totals(paths_df, "figure").drop("path"),
        [(1, "A & B", len(rows), 1.7e308)],
    )
    cells_df = blocks_df.select(F.inline("rows"))
    expected_cells = [
        (None, x) if x is None or abs(x) < inf else ("#NUM!", None) for x in numbers
    ]
    assert_rows_equal(
        cells_df.selectExpr(
            "sheet_row", "get(texts, 0)", "get(texts, 1)", "get(numbers, 1)"
        ),
        [
            (n, text, *cell)
            for n, (text, cell) in enumerate(zip(texts, expected_cells), 2)
        ],
    )


def test_rows_over_limit_are_split_across_files(spark, tmp_path):
    keys = ["a/b", "a b", "A B", "../..", "", "職" * 300]
    rows = [(key, 1) for key in [*keys, None]] + [("a/b", line) for line in range(2, 8)]
    df = spark.createDataFrame(rows, "key string, line int")
    export_df = df.selectExpr(
        "*", "explode(if(line = 1, array('few', 'all'), array('all'))) tab"
    )
    tabs = {"few": ["key"], "all": ["line"]}
    written_files = rows_of(
        write_workbooks(export_df, tabs, "key", "line", str(tmp_path), rows_per_tab=3)
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(
        row[2] for row in written_files
    )
    assert len({name.lower() for _, _, name in written_files}) == len(keys) + 2
    parts = [
        brute_force.read_worksheets((tmp_path / name).read_bytes())
        for key, _, name in sorted(written_files)
        if key == "a/b"
    ]
    assert [
        [[row["A"] for row in tab.values()] for tab in part.values()] for part in parts
    ] == [
        [["key", "a/b"], ["line", 1, 2, 3]],
        [["key"], ["line", 4, 5, 6]],
        [["key"], ["line", 7]],
    ]


@pytest.mark.parametrize("name", ["x" * 32, "a/b", ""])
def test_rejects_invalid_worksheet_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="name of a tab"):
        write_workbooks(spark.range(1), {name: ["id"]}, "id", "id", str(tmp_path))
