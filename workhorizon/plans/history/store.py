"""SCD Type 2 history of forecast figures, supporting point-in-time queries.

``history`` has one row per cell and validity interval (consecutive releases with the same value).
It is append-only, and ``retired`` lists the intervals superseded by later loads.
``forecasts`` holds each forecast's ``timeline`` of loaded releases, which grows by a few a year.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workhorizon.execution import materialize, run_concurrently, scratch_scope
from workhorizon.functions.aggregates import deterministic_sum
from workhorizon.operators.joins import join_lookup
from workhorizon.operators.ranking import balanced_range_filters
from workhorizon.operators.reshape import union_all
from workhorizon.plans.history.validity import (
    add_release_validation,
    filter_valid_releases,
    publication_order,
    read_figures,
    read_releases,
)
from workhorizon.sources.folder import TableFolder

CELL_KEYS = ("forecast_id", "noc", "variable", "area", "year")
INTERVAL_COLUMNS = (*CELL_KEYS, "from_release_id", "to_release_id", "value")
NUM_BATCHES = 3

_NULL_PREVIOUS_INTERVAL = (
    "CAST(NULL AS struct<run_id: string, start: bigint, end: bigint>) AS earlier"
)


def load_releases(releases: DataFrame, figures: DataFrame, store: TableFolder) -> None:
    """Load valid releases in one transaction, in any order, skipping those already loaded.

    Only intervals that contain or adjoin a new release are recomputed, and only those that change
    are written.
    """
    with scratch_scope(store.spark):
        timelines = materialize(_build_updated_timelines(releases, store))
        if "history" in store and timelines.isEmpty():
            return
        release_order = timelines.selectExpr(
            "forecast_id", "added", "timeline.release_id AS ids"
        )
        new_releases = release_order.withColumn("release_id", F.explode("added"))
        cells = (
            join_lookup(
                figures, new_releases.select("release_id"), ["release_id"], "left_semi"
            )
            .groupBy("release_id", *CELL_KEYS[1:])
            .agg(deterministic_sum("value").alias("value"))
        )
        cell_dfs = [
            join_lookup(cells, new_releases, ["release_id"], "inner").selectExpr(
                "*", _NULL_PREVIOUS_INTERVAL
            )
        ]
        if "history" in store:
            existing_forecasts = release_order.filter(F.size("ids") > F.size("added"))
            intervals = join_lookup(
                store.read("history"), existing_forecasts, ["forecast_id"], "inner"
            )
            cell_dfs.append(
                _explode_by_release(
                    _exclude_retired_intervals(
                        _filter_affected_intervals(intervals), store
                    )
                )
            )
        changed = materialize(_find_changed_intervals(union_all(cell_dfs)))
        with store.transaction():
            interval_id = F.concat_ws(
                "-", F.lit(store.version), F.monotonically_increasing_id()
            )
            retired = changed.select(F.explode("replaces").alias("run_id"))
            writes = [
                lambda: store.append(
                    "history",
                    changed.select(*INTERVAL_COLUMNS, interval_id.alias("run_id")),
                ),
                lambda: store.append("retired", retired),
                lambda: store.upsert(
                    "forecasts", timelines.drop("added"), ["forecast_id"]
                ),
            ]
            run_concurrently(lambda write: write(), writes)


def read_history(store: TableFolder) -> DataFrame:
    """Read the validity intervals that have not been retired.

    ``from_release_id`` is inclusive. ``to_release_id`` is exclusive, or null if still current.
    """
    return _exclude_retired_intervals(store.read("history"), store).select(
        *INTERVAL_COLUMNS
    )


def forecast_as_of(store: TableFolder, forecast_id: int, as_of: datetime) -> DataFrame:
    """Return the cells of the forecast's latest release as of a UTC timestamp.

    The result is empty if the timestamp precedes the first release.
    """
    forecast_filter = F.col("forecast_id") == forecast_id
    releases = (
        store.read("forecasts").filter(forecast_filter).select(F.inline("timeline"))
    )
    published_releases = releases.filter(
        F.col("published_at") <= F.lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    release_ids = [release.release_id for release in published_releases.collect()]
    has_ended = F.col("to_release_id").isNotNull() & F.col("to_release_id").isin(
        release_ids
    )
    snapshot = read_history(store).filter(
        forecast_filter & F.col("from_release_id").isin(release_ids) & ~has_ended
    )
    return snapshot.select(*CELL_KEYS, "value")


def build_forecast_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Load all valid releases, batched by forecast, and return the history.

    An interrupted load resumes when rerun.
    """
    releases = read_releases(spark, folder)
    figures = read_figures(spark, folder)
    store = TableFolder(spark, output)
    with scratch_scope(spark):
        valid_releases = materialize(
            filter_valid_releases(add_release_validation(releases, figures))
        )
        for batch_filter in balanced_range_filters(
            valid_releases, "forecast_id", batches
        ):
            load_releases(valid_releases.filter(batch_filter), figures, store)
    return read_history(store)


def _build_updated_timelines(releases: DataFrame, store: TableFolder) -> DataFrame:
    """Return the full ``timeline`` and ``added`` release IDs of each forecast with new releases."""
    entries = releases.select(
        "forecast_id", publication_order().alias("entry"), F.lit(True).alias("is_new")
    )
    if "forecasts" in store:
        existing = store.read("forecasts").select(
            "forecast_id", F.explode("timeline"), F.lit(False)
        )
        entries = entries.union(existing)
    return (
        entries.groupBy("forecast_id", "entry")
        .agg(F.bool_and("is_new").alias("is_new"))
        .groupBy("forecast_id")
        .agg(
            F.sort_array(F.collect_list("entry")).alias("timeline"),
            F.collect_list(F.when(F.col("is_new"), F.col("entry.release_id"))).alias(
                "added"
            ),
        )
        .filter(F.size("added") > 0)
    )


def _exclude_retired_intervals(intervals: DataFrame, store: TableFolder) -> DataFrame:
    return intervals.join(store.read("retired"), "run_id", "left_anti")


def _releases_in_interval(lead: int = 0) -> Column:
    """Return the release IDs now within a stored interval, plus up to ``lead`` preceding ones."""
    start_pos, end_pos = (
        F.array_position("ids", F.col(f"{bound}_release_id"))
        for bound in ("from", "to")
    )
    start_pos = F.greatest(start_pos - lead, F.lit(1))
    return F.slice("ids", start_pos, F.coalesce(end_pos, F.size("ids") + 1) - start_pos)


def _filter_affected_intervals(intervals: DataFrame) -> DataFrame:
    return intervals.filter(F.arrays_overlap(_releases_in_interval(lead=1), "added"))


def _explode_by_release(intervals: DataFrame) -> DataFrame:
    """Explode stored intervals to one row per release, keeping the interval in ``earlier``.

    New releases are excluded because they do not belong to a stored interval yet.
    """
    previous_interval = F.expr(
        "struct(run_id, from_release_id AS start, to_release_id AS end) AS earlier"
    )
    release_id = F.explode(F.array_except(_releases_in_interval(), "added")).alias(
        "release_id"
    )
    return intervals.select(*CELL_KEYS, "value", "ids", previous_interval, release_id)


def _find_changed_intervals(cells: DataFrame) -> DataFrame:
    """Return new or changed intervals, each with the IDs of the stored ones it ``replaces``."""
    position, value = F.col("place"), F.col("value")
    cell_window = Window.partitionBy(*CELL_KEYS).orderBy("place")
    previous = F.lag(F.struct(position, value)).over(cell_window)
    extends_interval = (previous["place"] == position - 1) & previous[
        "value"
    ].eqNullSafe(value)
    return (
        cells.withColumn(
            "place", F.array_position("ids", F.col("release_id")).cast("int")
        )
        .select(
            *CELL_KEYS,
            "release_id",
            value,
            position,
            "earlier",
            F.get("ids", position).alias("next_id"),
        )
        .withColumn(
            "run", F.sum(F.when(extends_interval, 0).otherwise(1)).over(cell_window)
        )
        .groupBy(*CELL_KEYS, "run")
        .agg(
            F.min_by("release_id", "place").alias("from_release_id"),
            F.max_by("next_id", "place").alias("to_release_id"),
            F.max("value").alias("value"),
            F.collect_set("earlier").alias("earlier"),
        )
        .filter(
            "NOT exists(earlier, e -> e.start = from_release_id AND e.end <=> to_release_id)"
        )
        .select(*INTERVAL_COLUMNS, F.col("earlier.run_id").alias("replaces"))
    )
