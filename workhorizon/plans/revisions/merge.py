"""Incremental merge of revision batches into the stored yearly employment table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import materialize, run_concurrently, scratch_scope
from workhorizon.operators.ranking import number_rows
from workhorizon.operators.reshape import explode_years, per_year_array, year_columns
from workhorizon.plans.forecast.inputs import read_input
from workhorizon.plans.revisions.feed import (
    CELL_KEYS,
    FEED_TABLE,
    PRECEDENCE_COLUMNS,
    normalize_revisions,
    get_valid_revisions,
    get_latest_revisions,
)
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import read_table

NUM_BATCHES = 4


def initialize_employment_table(
    sheet: DataFrame, feed: DataFrame, stored: TableFolder
) -> None:
    """Create the ``employment`` table with one row per code, area and year, unless it exists."""
    if "employment" in stored:
        return
    years = year_columns(sheet)
    series = sheet.dropna(subset=["noc", "area"]).groupBy("noc", "area")
    cells = explode_years(
        series.agg(per_year_array(years, F.sum).alias("value")), years, "value"
    )
    null_revision_columns = {
        name: F.lit(None).cast(feed.schema[name].dataType)
        for name in PRECEDENCE_COLUMNS
    }
    with stored.transaction():
        stored.replace(
            "employment",
            cells.withColumns({**null_revision_columns, "is_deleted": F.lit(False)}),
        )


def merge_batch(batch: DataFrame, stored: TableFolder) -> None:
    """Upsert any subset of the feed; invalid rows go to ``bad_revisions`` with their ``fault``.

    Only the affected cells are written. Deleted cells are kept as tombstones and revisions are
    ordered by event time, so replays and late-arriving data are safe.
    ``merged_revisions`` records the ids that have been processed.
    """
    invalid_revisions = normalize_revisions(batch).filter(F.col("fault").isNotNull())
    upserts = {
        "employment": (
            get_latest_revisions(get_valid_revisions(batch)),
            CELL_KEYS,
            PRECEDENCE_COLUMNS,
        ),
        "bad_revisions": (
            invalid_revisions.select(*batch.columns, "fault").distinct(),
            ["revision_id"],
        ),
        "merged_revisions": (batch.select("revision_id").distinct(), ["revision_id"]),
    }
    with stored.transaction():
        run_concurrently(lambda name: stored.upsert(name, *upserts[name]), upserts)


def merge_feed(
    feed: DataFrame, stored: TableFolder, batches: int = NUM_BATCHES
) -> None:
    """Merge unprocessed revisions in equal-sized batches, in arrival order.

    Revisions are staged once, partitioned by batch, to avoid rescanning the feed for each batch.
    """
    if "merged_revisions" in stored:
        feed = feed.join(stored.read("merged_revisions"), "revision_id", "left_anti")
    with scratch_scope(stored.spark):
        pending = materialize(feed.distinct())
        numbered_rows = number_rows(
            pending, [], ["received_at", "revision_id"], "place", "size"
        )
        batch = F.expr(f"int((place - 1) * {batches} DIV size)").alias("batch")
        staged = materialize(
            numbered_rows.select(*feed.columns, batch), partition_by="batch"
        )
        for (batch_id,) in sorted(staged.select("batch").distinct().collect()):
            merge_batch(staged.filter(F.col("batch") == batch_id).drop("batch"), stored)


def read_current_employment(stored: TableFolder) -> DataFrame:
    active_rows = stored.read("employment").filter(~F.col("is_deleted"))
    return active_rows.select(*CELL_KEYS, "value", "revision_id")


def merge_employment_revisions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Apply all updates, inserts and deletes and return yearly employment. The job is resumable."""
    feed = read_table(spark, folder, FEED_TABLE)
    stored = TableFolder(spark, output)
    initialize_employment_table(
        read_input(spark, folder, "employment_occupation"), feed, stored
    )
    merge_feed(feed, stored, batches)
    return read_current_employment(stored)
