"""Occupation analyses: profiles, top-N rankings, growth percentiles and replacement rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.functions.aggregates import is_positive, sum_strict
from workhorizon.functions.growth import compound_growth
from workhorizon.operators.joins import join_computed_lookup, null_safe_join
from workhorizon.operators.ranking import top_with_ties
from workhorizon.operators.reshape import (
    aggregate_elementwise,
    explode_years,
    per_year_array,
    union_all,
    year_columns,
)
from workhorizon.plans.forecast import measures
from workhorizon.plans.forecast.facts import (
    CODE_LISTS,
    classify_occupations,
    occupations_with_openings,
)
from workhorizon.plans.forecast.inputs import (
    OCCUPATION_SERIES_KEYS,
    OCCUPATION_SHEETS,
    OPENINGS,
    REPLACEMENT,
    TOTAL_AREA,
    Forecast,
    read_input,
)

PERCENTILES = (10, 25, 50, 75, 90)
# The relative rank error of a percentile within its area is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def occupation_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Return openings, employment, growth and openings per worker by occupation and area."""
    forecast = Forecast.read(spark, folder, [*OCCUPATION_SHEETS, *CODE_LISTS])
    demand_df = forecast["demand_occupation"].filter(F.col("variable") == OPENINGS)
    employment_df = forecast["employment_occupation"]
    combined_df = union_all(
        [
            demand_df.select(*OCCUPATION_SERIES_KEYS, "total"),
            employment_df.select(
                *OCCUPATION_SERIES_KEYS, "base_value", "final_value", "span"
            ),
        ]
    )
    is_demand = F.col("span").isNull()
    profiles_df = combined_df.groupBy(*OCCUPATION_SERIES_KEYS).agg(
        sum_strict("total", where=is_demand).alias("job_openings"),
        sum_strict("base_value", where=~is_demand).alias("employment"),
        sum_strict("final_value", where=~is_demand).alias("final_value"),
        F.max("span").alias("span"),
    )
    openings_rate = F.when(
        is_positive("employment"), F.col("job_openings") / F.col("employment")
    )
    return classify_occupations(profiles_df, forecast).select(
        *OCCUPATION_SERIES_KEYS,
        "broad",
        "teer",
        "job_openings",
        "employment",
        compound_growth("employment", "final_value", "span").alias("growth"),
        openings_rate.alias("openings_rate"),
    )


def top_occupation_openings(
    spark: SparkSession, folder: str, count: int = 50
) -> DataFrame:
    """Return each area's top occupations by openings, including ties, with their share of its total."""
    occupations_df = materialize(
        occupations_with_openings(read_input(spark, folder, "demand_occupation"))
    )
    top_df = top_with_ties(occupations_df, ["area"], "job_openings", count)
    area_totals_df = occupations_df.groupBy("area").agg(
        F.sum("job_openings").alias("area_total")
    )
    # Group ties first, so the window sees at most `count` rows per area however many there are.
    tie_counts_df = top_df.groupBy("area", "job_openings").agg(
        F.count("*").alias("tied")
    )
    openings = F.col("job_openings")
    tie_count = F.col("tied")
    area_total = F.col("area_total")
    cumulative_window = Window.partitionBy("area").orderBy(openings.desc())
    ranks_df = null_safe_join(tie_counts_df, area_totals_df, ["area"], "inner").select(
        "area",
        "job_openings",
        (F.sum(tie_count).over(cumulative_window) - tie_count + 1)
        .cast("int")
        .alias("openings_rank"),
        (openings / area_total).alias("share"),
        (F.sum(openings * tie_count).over(cumulative_window) / area_total).alias(
            "cumulative_share"
        ),
    )
    top_df = top_df.select("area", "noc", "description", "job_openings")
    return join_computed_lookup(top_df, ranks_df, ["area", "job_openings"])


def approx_growth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return five approximate percentiles of occupation growth per area, excluding undefined rates."""
    employment_df = read_input(spark, folder, "employment_occupation")
    series_df = measures.aggregate_employment_endpoints(
        employment_df, OCCUPATION_SERIES_KEYS
    )
    rates_df = measures.growth(series_df.filter("base_value > 0 AND final_value >= 0"))
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles_df = rates_df.groupBy("area").agg(
        F.count("*").alias("series_count"),
        F.percentile_approx("value", fractions, PERCENTILE_ACCURACY).alias("rates"),
    )
    exploded_percentiles = F.inline(
        F.arrays_zip(F.lit(list(PERCENTILES)), "rates")
    ).alias("percentile", "growth")
    return quantiles_df.select("*", exploded_percentiles).select(
        "area", "percentile", "series_count", "growth"
    )


def replacement_rate_model(
    spark: SparkSession, folder: str, total_area: str = TOTAL_AREA
) -> DataFrame:
    """Estimate the share of prior-year employment replaced annually, per broad group and tier.

    Fits a least squares regression with no intercept over all local areas, occupations and years.
    """
    forecast = Forecast.read(spark, folder, [*OCCUPATION_SHEETS, *CODE_LISTS])
    demand_df = forecast["demand_occupation"].filter(F.col("variable") == REPLACEMENT)
    employment_df = forecast["employment_occupation"]
    employment_cols = year_columns(employment_df)
    years = {
        year: name
        for year, name in year_columns(demand_df).items()
        if year - 1 in employment_cols
    }
    prior_year_cols = {year: employment_cols[year - 1] for year in years}
    combined_df = union_all(
        [
            demand_df.select("noc", "area", per_year_array(years).alias("y")),
            employment_df.select(
                "noc", "area", per_year_array(prior_year_cols).alias("x")
            ),
        ]
    )
    mean_exprs = (
        aggregate_elementwise("avg", col_name, len(years)) for col_name in "xy"
    )
    local_df = combined_df.filter(
        F.col("noc").isNotNull() & (F.col("area") != total_area)
    )
    series_df = materialize(
        classify_occupations(local_df.groupBy("noc", "area").agg(*mean_exprs), forecast)
    )
    observations_df = explode_years(series_df, years, "x", "y").filter(
        "x > 0 AND y IS NOT NULL"
    )
    group_keys = ["broad", "teer"]
    # The two code lists bound the number of rates, so they are safe to broadcast. Residuals are
    # computed directly, as the sum-of-squares shortcut suffers catastrophic cancellation on a close fit.
    rates_df = observations_df.groupBy(*group_keys).agg(
        F.expr("sum(x * y) / sum(x * x) AS rate")
    )
    return (
        null_safe_join(observations_df, F.broadcast(rates_df), group_keys, "inner")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("observation_count"),
            F.max("rate").alias("rate"),
            F.expr("sqrt(avg(pow(y - rate * x, 2))) AS rmse"),
        )
    )
