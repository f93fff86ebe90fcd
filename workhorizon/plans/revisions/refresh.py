"""Incremental refresh of stored employment and growth for broad groups affected by revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import materialize, scratch_scope
from workhorizon.functions.aggregates import sum_skip_missing
from workhorizon.functions.growth import compound_growth
from workhorizon.operators.joins import join_computed_lookup
from workhorizon.operators.reshape import union_all, year_columns
from workhorizon.plans.forecast.facts import classify_occupations
from workhorizon.plans.forecast.inputs import Forecast
from workhorizon.plans.revisions.feed import (
    FEED_TABLE,
    get_valid_revisions,
    get_latest_revisions,
)
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import read_table

GROUP_KEYS = ("area", "broad")


def refresh_growth(
    forecast: Forecast, feed: DataFrame, store: TableFolder
) -> DataFrame:
    """Upsert groups whose first or last year was revised into ``growth``, and return them.

    If the table does not exist, it is initialized from the unrevised sheet. Affected groups are
    fully recomputed rather than adjusted by a delta, so the refresh is idempotent.
    """
    years = year_columns(forecast["employment_occupation"])
    boundary_years = {"base_value": min(years), "final_value": max(years)}
    sheet = classify_occupations(forecast["employment_occupation"], forecast)
    sheet = sheet.select("noc", *GROUP_KEYS, *boundary_years)

    def aggregate_growth(cells: DataFrame) -> DataFrame:
        base_total, final_total = map(sum_skip_missing, boundary_years)
        growth = compound_growth(
            base_total, final_total, F.lit(max(years) - min(years))
        )
        return cells.groupBy(*GROUP_KEYS).agg(
            base_total.alias("employment"), growth.alias("growth")
        )

    if "growth" not in store:
        with store.transaction():
            store.replace("growth", aggregate_growth(sheet))
    with scratch_scope(store.spark), store.transaction():
        boundary_revisions = get_valid_revisions(feed).filter(
            F.col("year").isin(*boundary_years.values())
        )
        latest_revisions = materialize(
            classify_occupations(get_latest_revisions(boundary_revisions), forecast)
        )
        affected_rows = join_computed_lookup(
            sheet,
            latest_revisions.select(*GROUP_KEYS).distinct(),
            GROUP_KEYS,
            "left_semi",
        )
        merged_values = (
            F.coalesce(
                F.max(F.when(F.col("year") == year, F.zeroifnull("value"))), F.sum(name)
            )
            for name, year in boundary_years.items()
        )
        cells = (
            union_all([affected_rows, latest_revisions])
            .groupBy("noc", *GROUP_KEYS)
            .agg(*merged_values)
        )
        return store.upsert(
            "growth",
            aggregate_growth(cells.toDF("noc", *GROUP_KEYS, *boundary_years)),
            GROUP_KEYS,
        )


def refresh_growth_after_revisions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh and return base-year employment and growth for broad groups affected by revisions."""
    forecast = Forecast.read(spark, folder, ["employment_occupation", "noc_broad"])
    return refresh_growth(
        forecast, read_table(spark, folder, FEED_TABLE), TableFolder(spark, output)
    )
