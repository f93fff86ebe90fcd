"""Test that streaming results match batch results across incremental loads and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    OPENINGS,
    append_parquet_file,
    append_rows,
    build_release_file_rows,
    occupation_row,
    build_workbook,
)
from tests.support import assert_matches_sql, assert_rows_equal
from workhorizon.sources.files import SharedPath
from workhorizon.sources.folder import TableFolder
from workhorizon.streaming import releases, revisions, sheets, sql

STREAMS = {
    revisions.stream_latest_cells: ("employment_revisions", sql.LATEST_CELLS),
    revisions.stream_revision_activity: ("employment_revisions", sql.REVISION_ACTIVITY),
    sheets.stream_openings_by_broad: (
        "demand_occupation",
        sql.CURRENT_OPENINGS_BY_BROAD,
    ),
    sheets.stream_sector_employment: (
        "employment_industry",
        sql.YEARLY_SECTOR_EMPLOYMENT,
    ),
    releases.stream_release_readiness: ("release_files", sql.RELEASE_READINESS),
}


@pytest.fixture
def crash(spark, monkeypatch):
    """Return a runner that fails a stream just before or after it publishes its next batch."""
    original_create = SharedPath.create

    def run(stream, folder, output, after_publish):
        def failing_create(path, text):
            if after_publish:
                original_create(path, text)
            raise OSError("a failure made up for the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(SharedPath, "create", failing_create)
            stream(spark, folder, output)

    return run


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_stream_matches_batch_result_after_crashes(
    spark, stream, awkward_folder, tmp_path, crash
):
    table_name, expected_sql = STREAMS[stream]
    folder = str(tmp_path / "in")
    output = str(tmp_path / "out")
    for lookup in ("noc_broad", "noc_teer", "industry_mapping"):
        append_parquet_file(
            folder, lookup, pq.read_table(f"{awkward_folder}/{lookup}.parquet")
        )
    rows = pq.read_table(f"{awkward_folder}/{table_name}.parquet")
    append_parquet_file(folder, table_name, rows.slice(0, len(rows) // 2))
    crash(stream, folder, output, after_publish=True)
    append_parquet_file(folder, table_name, rows.slice(len(rows) // 2))
    crash(stream, folder, output, after_publish=False)
    assert_matches_sql(stream(spark, folder, output), expected_sql, folder)
    assert TableFolder(spark, output).progress == {"batch": 1}


def test_late_null_retracts_series_contribution(spark, tmp_path):
    def append_and_process(*rows):
        append_rows(tmp_path, "demand_occupation", rows)
        openings = sheets.stream_openings_by_broad(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return openings.select("area", "job_openings").distinct()

    append_rows(tmp_path, "noc_broad", [("6", "Service")])
    series_keys = [("#61", "A"), ("#62", "A"), ("#61", "B")]
    complete_rows = [occupation_row(*key, [1.0] * 10, OPENINGS) for key in series_keys]
    assert_rows_equal(append_and_process(*complete_rows), [("A", 20), ("B", 10)])
    rows_with_null = [
        occupation_row(*key, [None] + [1.0] * 9, OPENINGS) for key in series_keys[1:]
    ]
    assert_rows_equal(append_and_process(*rows_with_null), [("A", 10)])


def test_small_batch_reads_only_affected_partitions(spark, tmp_path):
    folder = str(tmp_path / "in")
    output = tmp_path / "out"
    rows = [
        occupation_row("#61", f"Area {number}", [1.0] * 10, OPENINGS)
        for number in range(60)
    ]
    append_rows(folder, "noc_broad", [("6", "Service")])
    append_rows(folder, "demand_occupation", rows)
    sheets.stream_openings_by_broad(spark, folder, str(output))
    files = list(output.glob("*/series/*/*.parquet"))
    (target_file,) = (
        f for f in files if "Area 0" in pq.ParquetFile(f).read()["area"].to_pylist()
    )
    unaffected_files = [file for file in files if file.parent != target_file.parent]
    assert len(unaffected_files) >= 0.9 * len(files) > 0
    for file in unaffected_files:
        # Corrupt the other partitions so that reading any of them fails the batch.
        file.write_bytes(b"not to be read")
    append_rows(folder, "demand_occupation", rows[:1])
    openings = sheets.stream_openings_by_broad(spark, folder, str(output))
    assert_rows_equal(openings.groupBy("job_openings").count(), [(10, 2 * 59), (20, 2)])


def test_landing_keeps_only_latest_readable_workbook(spark, tmp_path, crash):
    folder = str(tmp_path / "in")
    output = str(tmp_path / "out")

    def make_xlsx(*values):
        return build_workbook([2030], [[value] for value in values])

    initial_files = {"a.xlsx": make_xlsx(1, 2), "b.xlsx": make_xlsx(3, "x")}
    append_rows(
        folder, "release_files", build_release_file_rows(1, initial_files, delivery=1)
    )
    crash(releases.stream_workbook_landing, folder, output, after_publish=True)
    newer_rows = build_release_file_rows(
        1, {"a.xlsx": make_xlsx(), "b.xlsx": b"made-up damage"}, delivery=2
    )
    append_rows(
        folder,
        "release_files",
        newer_rows + build_release_file_rows(1, {"b.xlsx": make_xlsx(9)}, delivery=0),
    )
    crash(releases.stream_workbook_landing, folder, output, after_publish=False)
    assert_rows_equal(
        releases.stream_workbook_landing(spark, folder, output),
        [(1, "a.xlsx", 960, 0, 0, 0), (1, "b.xlsx", 981, 2, 1, 3)],
    )
    store = TableFolder(spark, output)
    assert_rows_equal(
        store.read("cells").select("file_id", "value"), [(981, 3), (981, None)]
    )
    assert spark.read.parquet(f"{output}/*/cells").filter("value = 9").isEmpty()
    assert_rows_equal(store.read("bad_workbooks").select("file_id"), [(961,)])
