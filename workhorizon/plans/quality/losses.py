"""Audits for data that is silently dropped, merged or double counted in the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.functions.aggregates import (
    is_positive,
    sum_skip_missing,
    has_multiple_values,
)
from workhorizon.functions.columns import quoted
from workhorizon.operators.joins import join_computed_lookup
from workhorizon.operators.linked import is_complete_key
from workhorizon.operators.reshape import union_all, year_columns
from workhorizon.plans.dashboard.selections import drilldown_source
from workhorizon.plans.forecast.facts import (
    CODE_LISTS,
    classify_occupations,
    match_industries,
)
from workhorizon.plans.forecast.inputs import (
    OCCUPATION_SERIES_KEYS,
    OCCUPATION_SHEETS,
    SHEET_COLUMNS,
    Forecast,
    read_input,
)
from workhorizon.plans.forecast.results import DRILLDOWN_LINK


def blank_cell_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report demand lost per area and variable because a blank year makes a series total null."""
    sheet = read_input(spark, folder, "demand_occupation")
    sum_sql = " + ".join(
        f"coalesce({quoted(name)}, 0D)" for name in year_columns(sheet).values()
    )
    series = sheet.groupBy(*OCCUPATION_SERIES_KEYS, "variable").agg(
        F.sum(F.expr(sum_sql)).alias("known"),
        F.bool_or(F.col("total").isNull()).alias("void"),
    )
    has_nulls = F.col("void")
    return series.groupBy("area", "variable").agg(
        F.count("*").alias("series_count"),
        F.count_if(has_nulls).alias("void_count"),
        sum_skip_missing("known", where=~has_nulls).alias("strict_total"),
        F.sum("known").alias("lenient_total"),
        sum_skip_missing("known", where=has_nulls).alias("lost"),
    )


def repeated_series_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows that merge into one chart bar: duplicates, restatements or shared titles."""
    forecast = Forecast.read(spark, folder, SHEET_COLUMNS)
    return union_all(
        _find_duplicate_series(forecast[name], name) for name in SHEET_COLUMNS
    )


def _find_duplicate_series(sheet: DataFrame, table_name: str) -> DataFrame:
    title, code = (
        ("description", "noc")
        if table_name in OCCUPATION_SHEETS
        else ("industry", "NULL")
    )
    df = sheet.selectExpr(
        "*",
        f"'{table_name}' AS table_name",
        f"{title} AS title",
        f"string({code}) AS code",
    )
    if "variable" not in df.columns:
        df = df.withColumn("variable", F.lit(None).cast("string"))
    is_restated = has_multiple_values(*year_columns(sheet).values())
    kind = (
        F.when(has_multiple_values("code"), "shared_title")
        .when(is_restated, "restated")
        .otherwise("copy")
    )
    return (
        df.withColumn("digits", F.substring("code", 2, 2))
        .groupBy("table_name", "title", "digits", "area", "variable")
        .agg(F.count("*").alias("row_count"), kind.alias("kind"))
        .filter(F.col("row_count") > 1)
    )


def industry_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report base-year employment per area that name matching drops or double counts."""
    forecast = Forecast.read(spark, folder, ["employment_industry", "industry_mapping"])
    match_counts = match_industries(forecast).groupBy("source_industry").count()
    employment = (
        forecast["employment_industry"]
        .groupBy("area", "industry")
        .agg(sum_skip_missing("base_value").alias("workers"))
    )
    workers = F.col("workers")
    matches = F.zeroifnull("matches")
    return (
        join_computed_lookup(
            employment, match_counts.toDF("industry", "matches"), ["industry"]
        )
        .groupBy("area")
        .agg(
            F.sum(workers).alias("sheet_employment"),
            sum_skip_missing(workers, where=matches == 0).alias("unmatched_employment"),
            sum_skip_missing(workers * (matches - 1), where=matches > 1).alias(
                "extra_employment"
            ),
            F.count_if((matches == 0) & F.col("industry").isNotNull()).alias(
                "unmatched_names"
            ),
            F.count_if(matches > 1).alias("ambiguous_names"),
        )
    )


def hidden_drilldown_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Report employment that is excluded from every drill-down selection, with the reason."""
    forecast = Forecast.read(spark, folder, [*OCCUPATION_SHEETS, *CODE_LISTS])
    keys = list(DRILLDOWN_LINK.key)
    positive_employment = forecast["employment_occupation"].filter(
        is_positive("base_value")
    )
    reason = F.when(is_complete_key(keys), "no_openings").otherwise("unclassified")
    groups = (
        classify_occupations(positive_employment, forecast)
        .groupBy(*keys)
        .agg(
            reason.alias("reason"),
            F.count("*").alias("row_count"),
            F.sum("base_value").alias("employment"),
        )
    )
    return groups.join(
        drilldown_source(forecast).select(*keys).distinct(), keys, "left_anti"
    )
