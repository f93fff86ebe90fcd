"""Employment time series analyses, computed per series over its own reported years."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.functions.growth import compound_growth, snap_to_zero
from workhorizon.operators.clustering import k_means
from workhorizon.operators.reshape import year_columns
from workhorizon.operators.series import (
    SeriesFunction,
    apply_to_points,
    fill_gaps,
    nest_cells,
    nest_cells_in_chunks,
    series_points,
    with_period,
    with_trend,
)
from workhorizon.plans.forecast.inputs import (
    INDUSTRY_SERIES_KEYS,
    OCCUPATION_SERIES_KEYS,
    read_input,
)
from workhorizon.sources.folder import TableFolder

MIN_TREND_POINTS = 3
TREND_TOLERANCE = 1e-7


def deepest_fall(years: np.ndarray, values: np.ndarray) -> float | None:
    """Return the maximum drawdown as a fraction of the running peak, or None if no peak is positive."""
    peaks = np.maximum.accumulate(values)
    has_positive_peak = peaks > 0
    return (
        ((peaks - values)[has_positive_peak] / peaks[has_positive_peak]).max()
        if has_positive_peak.any()
        else None
    )


def first_period_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each industry series' employment in its first reported year, and the period covered."""
    series_df = series_points(
        read_input(spark, folder, "employment_industry"), INDUSTRY_SERIES_KEYS
    )
    years_reported = F.size("points").alias("years_reported")
    return with_period(series_df).select(
        *INDUSTRY_SERIES_KEYS,
        "first_year",
        "last_year",
        "span",
        "first_value",
        years_reported
    )


def series_cagr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each occupation series' compound annual growth rate over its reported period."""
    series_df = series_points(
        read_input(spark, folder, "employment_occupation"), OCCUPATION_SERIES_KEYS
    )
    growth = compound_growth("first_value", "last_value", "span").alias("growth")
    return with_period(series_df).select(
        *OCCUPATION_SERIES_KEYS, "first_year", "last_year", growth
    )


def nest_series(
    spark: SparkSession, folder: str, max_points: int | None = None
) -> DataFrame:
    """Collect each industry series' cells into a sorted array that can be exploded to recover them.

    For series too long for one row, set ``max_points`` to split arrays into rows numbered by ``chunk``.
    """
    employment_df = read_input(spark, folder, "employment_industry")
    if max_points is None:
        nested_df = nest_cells(employment_df, INDUSTRY_SERIES_KEYS)
    else:
        nested_df = nest_cells_in_chunks(
            employment_df, INDUSTRY_SERIES_KEYS, max_points
        )
    return nested_df.withColumn("point_count", F.size("points"))


def apply_per_series(
    spark: SparkSession, folder: str, function: SeriesFunction = deepest_fall
) -> DataFrame:
    """Apply ``function(years, values)`` to produce one ``result`` per occupation series."""
    series_df = series_points(
        read_input(spark, folder, "employment_occupation"), OCCUPATION_SERIES_KEYS
    )
    return series_df.select(
        *OCCUPATION_SERIES_KEYS, apply_to_points(function).alias("result")
    )


def fill_blank_years(spark: SparkSession, folder: str) -> DataFrame:
    """Impute each occupation series' missing years from the neighbouring reported years."""
    employment_df = read_input(spark, folder, "employment_occupation")
    return fill_gaps(
        series_points(employment_df, OCCUPATION_SERIES_KEYS),
        year_columns(employment_df),
    )


def employment_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each occupation series and project one year past the forecast horizon."""
    employment_df = read_input(spark, folder, "employment_occupation")
    series_df = series_points(employment_df, OCCUPATION_SERIES_KEYS).withColumn(
        "point_count", F.size("points")
    )
    eligible_df = series_df.filter(F.col("point_count") >= MIN_TREND_POINTS)
    trend_cols = (
        snap_to_zero(c, TREND_TOLERANCE).alias(c)
        for c in ("slope", "projected", "r_squared")
    )
    return with_trend(eligible_df, max(year_columns(employment_df)) + 1).select(
        *OCCUPATION_SERIES_KEYS, "point_count", *trend_cols
    )


def cluster_growth_paths(
    spark: SparkSession, folder: str, output: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster occupation series by growth path using k-means, and write the ``centres`` table.

    Only series with a positive value in every year are included. A path is the log ratio of each
    later year's value to the base year's, which makes it scale-invariant.
    """
    employment_df = read_input(spark, folder, "employment_occupation")
    path_length = len(year_columns(employment_df)) - 1
    values = F.col("points.value")
    growth_path = F.transform(
        F.slice(values, 2, path_length), lambda value: F.log(value / values[0])
    )
    growth_paths_df = (
        series_points(employment_df, OCCUPATION_SERIES_KEYS)
        .filter((F.size(values) > path_length) & (F.array_min(values) > 0))
        .select(*OCCUPATION_SERIES_KEYS, growth_path.alias("path"))
    )
    clustered_df = k_means(growth_paths_df, "path", path_length, clusters)
    with TableFolder(spark, output).transaction() as output_tables:
        centres_df = clustered_df.groupBy("cluster", "centre").agg(
            F.count("*").alias("series_count")
        )
        output_tables.replace("centres", centres_df)
    return clustered_df.select(*OCCUPATION_SERIES_KEYS, "cluster", "distance")
