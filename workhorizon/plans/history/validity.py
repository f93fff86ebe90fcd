"""Read and validate forecast releases and their figures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.functions.text import spell_ampersands
from workhorizon.plans.forecast.inputs import OPENINGS
from workhorizon.sources.tables import read_table, require_columns

EMPLOYMENT = "Employment"
HORIZON_YEARS = 10
AREA_COUNT = 8


def read_releases(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["release_id", "forecast_id", "published_at"]
    table = read_table(spark, folder, "forecast_releases")
    return require_columns(table, "forecast_releases", columns).select(*columns)


def read_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Read figures with a non-null year and geographic area, normalizing the latter as ``area``."""
    columns = ["release_id", "noc", "description", "variable", "year", "value"]
    table = read_table(spark, folder, "forecast_figures")
    require_columns(table, "forecast_figures", [*columns, "geographic_area"])
    filtered = table.filter("geographic_area IS NOT NULL AND year IS NOT NULL")
    return filtered.select(*columns, spell_ampersands("geographic_area").alias("area"))


def publication_order() -> Column:
    """Return the sort key for a forecast's releases."""
    return F.struct("published_at", "release_id")


def add_release_validation(releases: DataFrame, figures: DataFrame) -> DataFrame:
    """Add each release's ``base_year`` and validation failure ``reason`` (null if valid).

    A valid release is published and has employment for a base year and the next ten years,
    openings for exactly those ten years, and the same eight areas in both.
    """
    variable = F.col("variable")
    year = F.col("year")
    area = F.col("area")
    has_employment = F.col("employed")
    has_openings = F.col("opened")
    coverage = (
        figures.filter(variable.isin(EMPLOYMENT, OPENINGS))
        .groupingSets(
            [["release_id", "year"], ["release_id", "area"]],
            "release_id",
            "year",
            "area",
        )
        .agg(
            F.max(variable == EMPLOYMENT).alias("employed"),
            F.max(variable == OPENINGS).alias("opened"),
        )
    )
    base_year = F.min(F.when(has_employment, year))

    def covers_horizon(has_data: Column, start_offset: int) -> Column:
        years = F.when(has_data, year)
        return (
            (F.count(years) == HORIZON_YEARS + 1 - start_offset)
            & (F.min(years) == base_year.cast("bigint") + start_offset)
            & (F.max(years) == base_year.cast("bigint") + HORIZON_YEARS)
        )

    coverage_summary = coverage.groupBy("release_id").agg(
        base_year.alias("base_year"),
        covers_horizon(has_employment, 0).alias("employment_years"),
        covers_horizon(has_openings, 1).alias("openings_years"),
        F.count(area).alias("areas"),
        F.count(F.when(has_employment & has_openings, area)).alias("shared_areas"),
    )
    rules = {
        "not published": F.col("published_at").isNotNull(),
        "employment does not cover eleven consecutive years": F.col("employment_years"),
        "openings do not cover just the last ten of those years": F.col(
            "openings_years"
        ),
        "employment and openings do not cover the same eight areas": (
            (F.col("areas") == AREA_COUNT) & (F.col("shared_areas") == AREA_COUNT)
        ),
    }
    reason = F.coalesce(
        *(
            F.when(condition, None).otherwise(message)
            for message, condition in rules.items()
        )
    )
    with_coverage = releases.join(coverage_summary, "release_id", "left")
    return with_coverage.select(*releases.columns, "base_year", reason.alias("reason"))


def filter_valid_releases(validation_results: DataFrame) -> DataFrame:
    return validation_results.filter(F.col("reason").isNull()).drop("reason")
