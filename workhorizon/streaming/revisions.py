"""Streaming jobs that consume the revision feed.

No watermark is set, because duplicates can arrive at any time and late revisions must still apply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.plans.revisions.feed import (
    CELL_KEYS,
    FEED_TABLE,
    normalize_revisions,
    get_valid_revisions,
    get_latest_revisions,
)
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import stream_table
from workhorizon.streaming.runner import run_streaming_query

LATE_AFTER_HOURS = 24


def stream_latest_cells(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``cells`` with the latest revision and revision count of each revised cell."""
    revisions_df = get_valid_revisions(
        stream_table(spark, folder, FEED_TABLE)
    ).dropDuplicates(["revision_id"])
    cells_df = get_latest_revisions(revisions_df, revision_count=F.count("*")).drop(
        "revised_at"
    )
    sink = TableFolder(spark, output)
    run_streaming_query(
        cells_df, sink, lambda df: sink.upsert("cells", df, CELL_KEYS), interval
    )
    return sink.read("cells")


def stream_revision_activity(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``activity`` with revision, delete and late counts per area and revision date."""
    is_late = F.expr(f"received_at > revised_at + INTERVAL {LATE_AFTER_HOURS} HOURS")
    key_cols = ["area", "revised_day"]
    activity_df = (
        normalize_revisions(stream_table(spark, folder, FEED_TABLE))
        .filter(F.col("revised_at").isNotNull())
        .withColumns({"revised_day": F.to_date("revised_at"), "is_late": is_late})
        .select("revision_id", *key_cols, "is_deleted", "is_late")
        .dropDuplicates(["revision_id"])
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("revision_count"),
            F.count_if("is_deleted").alias("delete_count"),
            F.count_if("is_late").alias("late_count"),
        )
    )
    sink = TableFolder(spark, output)
    run_streaming_query(
        activity_df, sink, lambda df: sink.upsert("activity", df, key_cols), interval
    )
    return sink.read("activity")
