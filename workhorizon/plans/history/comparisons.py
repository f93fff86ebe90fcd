"""Comparisons between releases of the same forecast."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import materialize, scratch_scope
from workhorizon.functions.aggregates import sum_skip_missing, sum_strict
from workhorizon.functions.growth import compound_growth
from workhorizon.operators.joins import join_computed_lookup, join_lookup
from workhorizon.operators.ranking import number_rows
from workhorizon.plans.forecast.inputs import OPENINGS
from workhorizon.plans.history.validity import (
    EMPLOYMENT,
    HORIZON_YEARS,
    add_release_validation,
    filter_valid_releases,
    publication_order,
    read_figures,
    read_releases,
)
from workhorizon.sources.folder import TableFolder

_PAIR_COLUMNS = ("forecast_id", "old_release_id", "first_year", "last_year")


def pair_consecutive_releases(valid_releases: DataFrame) -> DataFrame:
    """Pair each release with the previous one and add their overlapping year range.

    The range is null if they overlap by fewer than two years.
    """
    ranked = number_rows(
        valid_releases, ["forecast_id"], ["published_at", "release_id"], "place"
    )
    new = ranked.selectExpr(
        "forecast_id", "place", "release_id AS new_release_id", "base_year AS a"
    )
    old = ranked.selectExpr(
        "forecast_id",
        "place + 1 AS place",
        "release_id AS old_release_id",
        "base_year AS b",
    )
    first = F.greatest("a", "b")
    last = F.least("a", "b") + HORIZON_YEARS
    overlap = {
        "first_year": F.when(first < last, first),
        "last_year": F.when(first < last, last),
    }
    pairs = new.join(old, ["forecast_id", "place"]).withColumns(overlap)
    return pairs.select("new_release_id", *_PAIR_COLUMNS)


def compare_release_pairs(pairs: DataFrame, figures: DataFrame) -> DataFrame:
    """Compare each release pair's openings and growth per area over their overlapping years.

    A release belongs to at most two pairs, so the figures are scanned once and the join at most
    doubles their row count.
    """
    pair_releases = pairs.select(
        "*", F.explode(F.array("old_release_id", "new_release_id")).alias("release_id")
    )
    variable, year = F.col("variable"), F.col("year")
    pair_figures = join_computed_lookup(
        figures.filter(variable.isin(EMPLOYMENT, OPENINGS)),
        pair_releases,
        ["release_id"],
        "inner",
    )
    in_overlap = (year > F.col("first_year")) & (year <= F.col("last_year"))
    group_keys = ["new_release_id", "area", *_PAIR_COLUMNS]

    def sum_employment(year_column: str) -> Column:
        return F.sum(
            F.when(
                (variable == EMPLOYMENT) & (year == F.col(year_column)), F.col("value")
            )
        )

    num_years = F.col("last_year") - F.col("first_year")
    measures = {
        "openings": sum_skip_missing("openings"),
        "growth": compound_growth(
            sum_skip_missing("start"), sum_skip_missing("end"), num_years
        ),
    }
    by_release = (
        pair_figures.groupBy(*group_keys, "release_id", "noc", "description")
        .agg(
            sum_strict("value", where=(variable == OPENINGS) & in_overlap).alias(
                "openings"
            ),
            sum_employment("first_year").alias("start"),
            sum_employment("last_year").alias("end"),
        )
        .groupBy(*group_keys, "release_id")
        .agg(
            *(
                F.when(num_years.isNotNull(), value).alias(name)
                for name, value in measures.items()
            )
        )
    )

    def compare_measure(name: str) -> list[Column]:
        old, new = (
            F.max(
                F.when(F.col("release_id") == F.col(f"{side}_release_id"), F.col(name))
            )
            for side in ("old", "new")
        )
        return [
            old.alias(f"old_{name}"),
            new.alias(f"new_{name}"),
            (new - old).alias(f"{name}_change"),
        ]

    return by_release.groupBy(*group_keys).agg(
        *compare_measure("openings"), *compare_measure("growth")
    )


def release_forecast_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the change in each area's openings and growth between consecutive valid releases.

    Writes the result to ``changes``, and invalid releases with their reason to ``left_out``.
    """
    figures = read_figures(spark, folder)
    store = TableFolder(spark, output)
    with scratch_scope(spark), store.transaction():
        validation_results = materialize(
            add_release_validation(read_releases(spark, folder), figures)
        )
        store.replace(
            "left_out",
            validation_results.filter("reason IS NOT NULL").drop("base_year"),
        )
        return store.replace(
            "changes",
            compare_release_pairs(
                pair_consecutive_releases(filter_valid_releases(validation_results)),
                figures,
            ),
        )


def backtest_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure employment forecast error against later actuals, by area and years ahead.

    A year's actuals come from the latest valid release with that base year. ``bias`` is the sum of
    errors and ``relative_error`` the sum of absolute errors, each divided by the sum of absolute
    actuals.
    """
    figures = read_figures(spark, folder)
    valid_releases = materialize(
        filter_valid_releases(
            add_release_validation(read_releases(spark, folder), figures)
        )
    )
    employment = figures.filter(
        (F.col("variable") == EMPLOYMENT) & F.col("noc").isNotNull()
    )
    cell_keys = ["forecast_id", "noc", "area", "year"]
    cells = (
        join_lookup(employment, valid_releases, ["release_id"], "inner")
        .groupBy(*cell_keys, "base_year", publication_order().alias("published"))
        .agg(sum_strict("value").alias("figure"))
        .filter(F.col("figure").isNotNull())
    )
    latest_releases = valid_releases.groupBy("forecast_id", "base_year").agg(
        F.max(publication_order()).alias("published")
    )
    actuals = join_computed_lookup(
        cells.filter("year = base_year"),
        latest_releases.select("published"),
        ["published"],
        "left_semi",
    ).selectExpr(*cell_keys, "published AS observed", "figure AS outcome")
    error = F.col("figure") - F.col("outcome")
    total_abs_actuals = F.sum(F.abs("outcome"))
    return (
        cells.filter("year > base_year")
        .join(actuals, cell_keys)
        .filter("published < observed")
        .groupBy("forecast_id", "area", F.expr("year - base_year AS years_ahead"))
        .agg(
            F.count("*").alias("comparison_count"),
            F.try_divide(F.sum(error), total_abs_actuals).alias("bias"),
            F.try_divide(F.sum(F.abs(error)), total_abs_actuals).alias(
                "relative_error"
            ),
        )
    )
