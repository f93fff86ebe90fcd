"""Reconciliation checks for values that the sheets report in two ways.

Each check unions its sources and aggregates them once in wide format. This avoids a join, groups
null keys together, and defers unpivoting the years until after the shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.functions.aggregates import sum_skip_missing, sum_strict
from workhorizon.operators.reshape import (
    explode_years,
    per_year_array,
    union_all,
    year_columns,
)
from workhorizon.plans.forecast.facts import filter_demand_variables
from workhorizon.plans.forecast.inputs import (
    EXPANSION,
    DEMAND_MEASURES,
    OCCUPATION_SERIES_KEYS,
    OCCUPATION_SHEETS,
    TOTAL_AREA,
    Forecast,
    read_input,
)

# Measured in persons. Smaller differences may be rounding errors.
TOLERANCE = 0.5


def _filter_discrepancies(df: DataFrame, gap: Column) -> DataFrame:
    return df.withColumn("gap", gap).filter(F.abs("gap") > TOLERANCE)


def _strict_sums_by_year(years: Mapping[int, str], condition: Column) -> Column:
    return per_year_array(years, lambda value: sum_strict(value, condition))


def total_area_reconciliation(
    spark: SparkSession, folder: str, total_area: str = TOTAL_AREA
) -> DataFrame:
    """Return occupations and years where the total area differs from the sum of the local areas."""
    sheet = read_input(spark, folder, "employment_occupation")
    years = year_columns(sheet)
    is_total = F.col("geographic_area") == total_area
    sums = sheet.groupBy("noc", "description").agg(
        per_year_array(years, lambda value: F.sum(F.when(is_total, value))).alias(
            "stated"
        ),
        per_year_array(years, lambda value: F.sum(F.when(~is_total, value))).alias(
            "local_sum"
        ),
    )
    yearly = explode_years(sums, years, "stated", "local_sum")
    return _filter_discrepancies(
        yearly, F.zeroifnull("stated") - F.zeroifnull("local_sum")
    )


def openings_identity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return series and years where job openings differ from expansion plus replacement."""
    sheet = filter_demand_variables(read_input(spark, folder, "demand_occupation"))
    years = year_columns(sheet)
    sums = sheet.groupBy(*OCCUPATION_SERIES_KEYS).agg(
        *(
            _strict_sums_by_year(years, F.col("variable") == variable).alias(name)
            for name, variable in DEMAND_MEASURES.items()
        )
    )
    yearly = explode_years(sums, years, *DEMAND_MEASURES)
    return _filter_discrepancies(
        yearly, F.expr("job_openings - expansion - replacement")
    )


def expansion_employment_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return series and years where expansion demand differs from the change in employment."""
    forecast = Forecast.read(spark, folder, OCCUPATION_SHEETS)
    demand = forecast["demand_occupation"].filter(F.col("variable") == EXPANSION)
    employment = forecast["employment_occupation"]
    employment_cols = year_columns(employment)
    years = {
        y: name
        for y, name in year_columns(demand).items()
        if {y, y - 1} <= employment_cols.keys()
    }
    is_demand = F.col("base_year").isNull()
    sums = (
        union_all([demand, employment])
        .groupBy(*OCCUPATION_SERIES_KEYS)
        .agg(
            _strict_sums_by_year(years, is_demand).alias("expansion"),
            _strict_sums_by_year(
                {year: employment_cols[year] for year in years}, ~is_demand
            ).alias("after"),
            _strict_sums_by_year(
                {year: employment_cols[year - 1] for year in years}, ~is_demand
            ).alias("before"),
        )
    )
    yearly = explode_years(sums, years, "expansion", "after", "before").selectExpr(
        *OCCUPATION_SERIES_KEYS,
        "year",
        "expansion",
        "after - before AS employment_change"
    )
    return _filter_discrepancies(yearly, F.expr("expansion - employment_change"))


def occupation_industry_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare occupation and industry employment totals for each area and year."""
    sources = {
        "by_occupation": "employment_occupation",
        "by_industry": "employment_industry",
    }
    forecast = Forecast.read(spark, folder, sources.values())

    def compute_yearly_totals(name: str) -> DataFrame:
        sheet = forecast[sources[name]]
        years = year_columns(sheet)
        sums = sheet.groupBy("area").agg(
            per_year_array(years, sum_skip_missing).alias(name)
        )
        return explode_years(sums, years, name)

    return (
        union_all(map(compute_yearly_totals, sources))
        .groupBy("area", "year")
        .agg(*(F.sum(name).alias(name) for name in sources))
        .withColumn("gap", F.col("by_industry") - F.col("by_occupation"))
        .withColumn("relative_gap", F.try_divide("gap", "by_occupation"))
    )
