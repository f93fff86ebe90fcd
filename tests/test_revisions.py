"""Test that revisions produce the same tables regardless of batching, replays or interruptions."""

import pytest
from pyspark.sql import functions as F

from tests.builders import append_rows, hours, occupation_row
from tests.support import assert_matches_sql, assert_rows_equal
from workhorizon.plans.revisions import merge, sql
from workhorizon.plans.revisions.refresh import refresh_growth_after_revisions
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import read_table


@pytest.fixture
def folder(tmp_path):
    rows = [occupation_row(noc, "A & B", [10.0] * 11) for noc in ("#61", "#62", "#11")]
    append_rows(tmp_path, "employment_occupation", rows)
    append_rows(tmp_path, "noc_broad", [("6", "Service"), ("1", "Office")])
    invalid_revision = (3, "#61", "A and B", 2024, "review", 1.0, hours(9), hours(9))
    append_rows(
        tmp_path,
        "employment_revisions",
        [
            (1, "#61", "A and B", 2024, "delete", 4.0, hours(5), hours(6)),
            (2, "#61", "A & B", 2024, "set", 99.0, hours(1), hours(900)),
            *[invalid_revision] * 2,
            (4, None, "A & B", 2024, "set", 1.0, hours(9), hours(900)),
        ],
    )
    return str(tmp_path)


def test_interrupted_merge_resumes_and_replay_is_idempotent(spark, folder, monkeypatch):
    output = f"{folder}/out"
    merge_batch = merge.merge_batch

    def interrupt_after_first_batch(*args):
        merge_batch(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(merge, "merge_batch", interrupt_after_first_batch)
        merge.merge_employment_revisions(spark, folder, output)
    assert merge.read_current_employment(TableFolder(spark, output)).count() == 32

    merge.merge_employment_revisions(spark, folder, output)
    store = TableFolder(spark, output)
    assert store.version == 1 + 4
    replay_df = read_table(spark, folder, "employment_revisions").filter(
        F.col("revision_id") > 1
    )
    merge.merge_batch(replay_df, store)
    assert_matches_sql(
        merge.read_current_employment(store), sql.MERGED_EMPLOYMENT, folder
    )
    assert_rows_equal(
        store.read("bad_revisions").select("revision_id", "fault"),
        [(3, "unknown change_type"), (4, "no noc")],
    )


def test_single_day_feed_is_batched_in_order_and_read_once(spark, tmp_path):
    rows = [
        (n, "#61", "A", 2000 + n, "set", 1.0, hours(0), hours(-n // 2))
        for n in range(12)
    ]
    append_rows(tmp_path, "employment_revisions", rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feed = read_table(spark, str(tmp_path), "employment_revisions")
    store = TableFolder(spark)
    merge.merge_feed(feed.mapInArrow(count_rows, feed.schema), store, batches=3)
    assert (store.version, rows_read.value) == (3, len(rows))
    first_version = spark.read.parquet(f"{store.path}/00000001-*/employment")
    assert_rows_equal(first_version.select("revision_id"), [(11,), (10,), (9,), (7,)])


def test_late_arriving_revisions_are_merged(spark, folder):
    merge.merge_employment_revisions(spark, folder, f"{folder}/out")
    late_revision = (5, "#9", "C", 2050, "set", None, hours(1), hours(2))
    append_rows(folder, "employment_revisions", [late_revision])
    merged = merge.merge_employment_revisions(spark, folder, f"{folder}/out")
    assert_rows_equal(
        merged.filter("revision_id IS NOT NULL"), [("#9", "C", 2050, None, 5)]
    )


def test_refresh_is_idempotent_and_preserves_unaffected_groups(spark, folder):
    updated = ("A and B", "Service", 10.0, 2**0.1 - 1)
    for _ in range(2):
        assert_rows_equal(
            refresh_growth_after_revisions(spark, folder, f"{folder}/out"), [updated]
        )
        growth_df = TableFolder(spark, f"{folder}/out").read("growth")
        assert_rows_equal(growth_df, [updated, ("A and B", "Office", 10.0, 0.0)])
