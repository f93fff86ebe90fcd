"""Fuzzy matching of source industry spellings against the official names and each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.operators.blocking import distinct_texts
from workhorizon.operators.components import connected_components
from workhorizon.operators.fuzzy import fuzzy_match_texts, fuzzy_join
from workhorizon.operators.joins import with_group_aggregates
from workhorizon.operators.reshape import union_all
from workhorizon.operators.trigrams import similar_pairs
from workhorizon.plans.forecast.facts import source_industry_names
from workhorizon.plans.forecast.inputs import INDUSTRY_SHEETS, Forecast


def read_industry_inputs(spark: SparkSession, folder: str) -> Forecast:
    return Forecast.read(spark, folder, [*INDUSTRY_SHEETS, "industry_mapping"])


def get_industry_names(forecast: Forecast) -> DataFrame:
    """Return distinct names as ``text``, flagged ``is_left`` (sheets) and ``is_right`` (mapping)."""
    official_names = forecast["industry_mapping"].select("industry_name")
    return distinct_texts(
        source_industry_names(forecast).toDF("text"), official_names.toDF("text")
    )


def fuzzy_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join source spellings to official names within an edit distance of two."""
    names = get_industry_names(read_industry_inputs(spark, folder))
    spellings = names.filter("is_left").selectExpr("text AS source_industry")
    official_names = names.filter("is_right").selectExpr("text AS industry_name")
    return fuzzy_join(spellings, official_names, "source_industry", "industry_name")


def industry_spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster spellings into connected components of fuzzy matches, each with a canonical name.

    The canonical name is the first official name in sort order, or else the first spelling.
    """
    names = get_industry_names(read_industry_inputs(spark, folder))
    spellings = names.selectExpr("text AS spelling", "is_right AS is_official")
    self_join_input = names.selectExpr(
        "text", "id", "true AS is_left", "true AS is_right"
    )
    edges = fuzzy_match_texts(self_join_input).filter("left_text < right_text")
    components = connected_components(edges.drop("distance")).toDF(
        "spelling", "component"
    )
    clustered = spellings.join(components, "spelling", "left").withColumn(
        "component", F.coalesce("component", "spelling")
    )
    official_name = F.when(F.col("is_official"), F.col("spelling"))
    return with_group_aggregates(
        clustered,
        ["component"],
        cluster_name=F.coalesce(F.min(official_name), F.min("spelling")),
        cluster_size=F.count("*"),
        official_count=F.count(official_name),
    ).drop("is_official", "component")


def suggest_industry_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest official names for unofficial ones that differ in case, ampersands or word order."""
    names = get_industry_names(read_industry_inputs(spark, folder))
    match_input = names.withColumn("is_left", F.col("is_left") & ~F.col("is_right"))
    return similar_pairs(match_input).toDF(
        "source_industry", "industry_name", "similarity"
    )


def industry_mapping_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Report mapping problems that distort the results, one row per official name and ``issue``.

    ``no_sector`` leaves rows unclassified. ``several_sectors`` and ``lookalike`` (another official
    name within two edits) cause double counting. ``unused`` matches no spelling in the sheets.
    """
    forecast = read_industry_inputs(spark, folder)
    names = get_industry_names(forecast)
    pairs = fuzzy_match_texts(names.withColumn("is_left", F.lit(True)))
    match_flags = pairs.join(
        names.withColumnRenamed("text", "left_text"), "left_text"
    ).selectExpr(
        "right_text AS industry_name",
        "is_left AS is_used",
        "is_right AND distance > 0 AS has_twin",
    )
    mapping = forecast["industry_mapping"].filter(F.col("industry_name").isNotNull())
    mapping_flags = mapping.withColumn("is_blank", F.col("aggregate_industry").isNull())
    checks = {
        "no_sector": F.bool_or("is_blank"),
        "several_sectors": F.min("aggregate_industry") != F.max("aggregate_industry"),
        "lookalike": F.bool_or("has_twin"),
        "unused": F.count_if("is_used") == 0,
    }
    issues = F.array_compact(
        F.array(*(F.when(check, issue) for issue, check in checks.items()))
    )
    report = (
        union_all([mapping_flags, match_flags])
        .groupBy("industry_name")
        .agg(issues.alias("issues"))
    )
    return report.select("industry_name", F.explode("issues").alias("issue"))
