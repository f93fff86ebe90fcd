"""Validation and deduplication of the feed of cell-level employment revisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.functions.text import spell_ampersands
from workhorizon.sources.tables import require_columns

FEED_TABLE = "employment_revisions"
CELL_KEYS = ("noc", "area", "year")
# A cell's latest revision is the one that sorts highest by these columns, regardless of arrival time.
PRECEDENCE_COLUMNS = ("revised_at", "revision_id")

_REQUIRED_COLUMNS = ("noc", "geographic_area", "forecast_year", "revised_at")


def normalize_revisions(feed: DataFrame) -> DataFrame:
    """Derive the stored table's columns from the feed. ``fault`` holds any validation error."""
    other_columns = ("revision_id", "change_type", "employment", "received_at")
    is_deleted = F.col("change_type") == "delete"
    validation_error = F.coalesce(
        *(F.when(F.col(name).isNull(), f"no {name}") for name in _REQUIRED_COLUMNS),
        F.when(F.col("change_type").isin("set", "delete"), None).otherwise(
            "unknown change_type"
        ),
    )
    return require_columns(
        feed, FEED_TABLE, [*_REQUIRED_COLUMNS, *other_columns]
    ).withColumns(
        {
            "area": spell_ampersands("geographic_area"),
            "year": F.col("forecast_year"),
            "is_deleted": is_deleted,
            "value": F.when(~is_deleted, F.col("employment")),
            "fault": validation_error,
        }
    )


def get_valid_revisions(feed: DataFrame) -> DataFrame:
    valid_revisions = normalize_revisions(feed).filter(F.col("fault").isNull())
    return valid_revisions.select(
        *CELL_KEYS, *PRECEDENCE_COLUMNS, "is_deleted", "value"
    )


def get_latest_revisions(valid_revisions: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the latest revision per cell, using aggregation so hot keys are reduced map-side."""
    latest = F.max(F.struct(*PRECEDENCE_COLUMNS, "is_deleted", "value")).alias("winner")
    aggregates = (expr.alias(name) for name, expr in extra_aggs.items())
    return (
        valid_revisions.groupBy(*CELL_KEYS)
        .agg(latest, *aggregates)
        .select(*CELL_KEYS, "winner.*", *extra_aggs)
    )
