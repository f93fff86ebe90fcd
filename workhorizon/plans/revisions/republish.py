"""Propagation of the revision feed to the saved results and published pages."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import (
    materialize,
    run_concurrently,
    scratch_path,
    scratch_scope,
)
from workhorizon.functions.aggregates import is_finite
from workhorizon.functions.columns import as_column
from workhorizon.operators.joins import join_computed_lookup, join_lookup
from workhorizon.operators.reshape import union_all, year_columns
from workhorizon.plans.dashboard.publish import publish_pages
from workhorizon.plans.dashboard.saved import SavedForecast
from workhorizon.plans.forecast.inputs import TOTAL_AREA, Forecast
from workhorizon.plans.forecast.preprocess import replace_results, save_results
from workhorizon.plans.forecast.results import RESULTS, find_category_column
from workhorizon.plans.revisions.feed import (
    FEED_TABLE,
    normalize_revisions,
    get_valid_revisions,
    get_latest_revisions,
)
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import read_table

SHEET = "employment_occupation"
REVISED_RESULTS = [result for result in RESULTS if result.sheet == SHEET]
FIGURE_KEYS = ("dataset", "area", "noc", "category")
# Relative tolerance (absolute below magnitude 1), well above rounding error from summation order.
TOLERANCE = 1e-9

_SERIES_KEYS = ("noc", "area")


def apply_revisions(
    sheet: DataFrame, feed: DataFrame, only: Collection[int] = ()
) -> DataFrame:
    """Apply each cell's latest revision to the employment sheet, within the sheet's years.

    Each revised (code, area) pair becomes one row, with the code's alphabetically first title.
    Cells deleted or set to null become 0. Other cells sum the replaced rows, or are 0 in a new row.
    ``only`` limits the years returned; a revision to another year still marks its row as revised.
    """
    years = year_columns(sheet)
    value_columns = {
        year: as_column(name) for year, name in years.items() if year in (only or years)
    }
    latest_revisions = get_latest_revisions(
        get_valid_revisions(feed).filter(F.col("year").isin(*years))
    )
    revised_values = (
        F.max(F.when(F.col("year") == year, F.zeroifnull("value")))
        for year in value_columns
    )
    revised_series = materialize(
        latest_revisions.groupBy(*_SERIES_KEYS).agg(
            F.array(*revised_values).alias("revised")
        )
    )
    affected_rows, unaffected_rows = (
        join_lookup(sheet, revised_series.select(*_SERIES_KEYS), _SERIES_KEYS, how)
        for how in ("left_semi", "left_anti")
    )
    zero_if_new = F.when(F.count("revised") == F.count("*"), 0.0)
    merged_values = (
        F.coalesce(
            F.max(F.col("revised")[index]), F.sum(value_columns[year]), zero_if_new
        ).alias(years[year])
        for index, year in enumerate(value_columns)
    )
    titles = sheet.groupBy("noc").agg(F.min("description").alias("description"))
    merged_rows = (
        union_all([affected_rows, revised_series])
        .groupBy(*_SERIES_KEYS)
        .agg(*merged_values)
    )
    return union_all(
        [unaffected_rows, join_computed_lookup(merged_rows, titles, ["noc"])]
    ).select(
        "noc",
        "description",
        F.col("area").alias("geographic_area"),
        *value_columns.values(),
    )


def get_rejected_revisions(sheet: DataFrame, feed: DataFrame) -> DataFrame:
    """Each revision that is invalid or outside the sheet's years, once, with its ``fault``."""
    out_of_range_error = F.when(
        ~F.col("year").isin(*year_columns(sheet)), "outside the sheet's years"
    )
    checked_revisions = normalize_revisions(feed).select(
        *feed.columns, F.coalesce("fault", out_of_range_error).alias("fault")
    )
    return checked_revisions.filter(F.col("fault").isNotNull()).distinct()


def moved_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return figures that were ``added``, ``removed`` or ``changed``, summing duplicate keys.

    Both versions are compared in one aggregation. Null, NaN and infinities equal only themselves.
    """
    is_new = F.col("is_new")
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    comparison = (
        union_all(
            [
                old.withColumn("is_new", F.lit(False)),
                new.withColumn("is_new", F.lit(True)),
            ]
        )
        .groupBy(*FIGURE_KEYS)
        .agg(
            F.when(F.bool_and(is_new), "added")
            .when(F.bool_and(~is_new), "removed")
            .alias("fate"),
            F.sum(F.when(~is_new, F.col("value"))).alias("old_value"),
            F.sum(F.when(is_new, F.col("value"))).alias("new_value"),
        )
    )
    exceeds_tolerance = F.abs(new_value - old_value) > TOLERANCE * F.greatest(
        F.abs(old_value), F.lit(1)
    )
    finite_values_differ = F.when(
        is_finite(old_value) & is_finite(new_value), exceeds_tolerance
    )
    changed_label = F.when(
        finite_values_differ.otherwise(~old_value.eqNullSafe(new_value)), "changed"
    )
    change_type = F.coalesce("fate", changed_label).alias("change")
    return comparison.select(*FIGURE_KEYS, change_type, old_value, new_value).dropna(
        subset="change"
    )


def revise_results(
    forecast: Forecast, feed: DataFrame, store: TableFolder
) -> DataFrame:
    """Recompute and overwrite the employment sheet's nine saved results with revisions applied.

    The same transaction writes ``bad_revisions`` and ``moved_figures``; the latter is returned. The
    first run snapshots ``unrevised_figures``, and every run starts from that baseline and the
    unrevised sheet. Reruns are idempotent, and a longer feed shows all changes since preprocessing.
    """
    sheet = forecast[SHEET]
    previous_results = SavedForecast.open(store).results

    def rebuild_results() -> dict[str, DataFrame]:
        # The results read only the first and last year, so only those cells need to be updated.
        boundary_years = {bound(year_columns(sheet)) for bound in (min, max)}
        revised_forecast = forecast.using(
            SHEET, materialize(apply_revisions(sheet, feed, boundary_years))
        )
        return replace_results(revised_forecast, REVISED_RESULTS, store)

    def write_audit_tables() -> None:
        store.replace("bad_revisions", get_rejected_revisions(sheet, feed))
        if "unrevised_figures" not in store:
            store.replace("unrevised_figures", _union_result_figures(previous_results))

    with scratch_scope(store.spark), store.transaction():
        results = run_concurrently(
            lambda step: step(), [rebuild_results, write_audit_tables]
        )[rebuild_results]
        changes = moved_figures(
            store.read("unrevised_figures"), _union_result_figures(results)
        )
        return store.replace("moved_figures", changes)


def republish(
    forecast: Forecast,
    feed: DataFrame,
    store: TableFolder,
    published: TableFolder,
    default_area: str = TOTAL_AREA,
) -> DataFrame:
    """Run :func:`revise_results`, then republish pages that no longer match the saved results.

    If interrupted between the two steps, the previous pages stay intact until a rerun updates them.
    """
    changes = revise_results(forecast, feed, store)
    publish_pages(SavedForecast.open(store), published, default_area, only_stale=True)
    return changes


def republish_after_revisions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    default_area: str = TOTAL_AREA,
) -> DataFrame:
    """Apply revisions to ``results`` and ``pages`` under ``output`` and return the changed figures.

    If either folder does not exist yet, it is first initialized without applying revisions.
    """
    forecast = Forecast.read(spark, folder)
    feed = read_table(spark, folder, FEED_TABLE)
    output = output or scratch_path(spark, "output")
    store, published = (
        TableFolder(spark, f"{output}/{name}") for name in ("results", "pages")
    )
    if not store.version:
        save_results(forecast, store)
    if not published.version:
        publish_pages(SavedForecast.open(store), published, default_area)
    return republish(forecast, feed, store, published, default_area)


def _union_result_figures(results: Mapping[str, DataFrame]) -> DataFrame:
    tables = ((result.name, results[result.name]) for result in REVISED_RESULTS)
    return union_all(
        table.selectExpr(
            f"'{name}' AS dataset", f"{find_category_column(table)} AS category", "*"
        )
        for name, table in tables
    ).select(*FIGURE_KEYS, "value")
