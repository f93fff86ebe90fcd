"""Build the four fact tables by joining sheets to their lookups and summing demand over the horizon.

Jobs use the wide format, with measures and years as columns. The long format, with one row per
component or year, is used for publishing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.functions.aggregates import is_positive, sum_skip_missing, sum_strict
from workhorizon.functions.text import extract_code_digit
from workhorizon.operators.fuzzy import fuzzy_match_keys
from workhorizon.operators.joins import join_lookup, unmatched_lookup_entries
from workhorizon.operators.reshape import union_all, unpivot_labelled, unpivot_years
from workhorizon.plans.forecast.inputs import (
    DEMAND_COMPONENTS,
    DEMAND_SHEETS,
    INDUSTRY_SERIES_KEYS,
    INDUSTRY_SHEETS,
    DEMAND_MEASURES,
    OCCUPATION_SERIES_KEYS,
    OCCUPATION_SHEETS,
    OPENINGS,
    Forecast,
)

# Positions of the broad group and training tier digits in an occupation code.
CODE_DIGIT_POSITIONS = {"broad": 1, "teer": 2}
CODE_LISTS = ("noc_broad", "noc_teer")
CLASSIFICATION_COLUMNS = ("broad", "teer", "aggregate_industry")

OCCUPATION_COLUMNS = ("noc", "description", "area", "broad", "teer")
INDUSTRY_COLUMNS = ("source_industry", "industry", "aggregate_industry", "area")


def filter_demand_variables(demand_df: DataFrame) -> DataFrame:
    """Filter demand rows to the three variables used by the results."""
    return demand_df.filter(F.col("variable").isin(*DEMAND_MEASURES.values()))


def horizon_demand(demand_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``expansion``, ``replacement`` and ``job_openings`` to one row per series.

    A measure is null if its variable is absent or has a null value. Openings come directly from
    the source and are never derived from the two components.
    """
    agg_exprs = (
        sum_strict("total", where=F.col("variable") == variable).alias(name)
        for name, variable in DEMAND_MEASURES.items()
    )
    return filter_demand_variables(demand_df).groupBy(*keys).agg(*agg_exprs)


def occupations_with_openings(demand_df: DataFrame) -> DataFrame:
    """Return the occupations in each area with non-null, positive ``job_openings``."""
    return (
        demand_df.filter(F.col("variable") == OPENINGS)
        .groupBy(*OCCUPATION_SERIES_KEYS)
        .agg(sum_strict("total").alias("job_openings"))
        .filter(is_positive("job_openings"))
    )


def unpivot_components(demand_df: DataFrame) -> DataFrame:
    """Unpivot each row into two ``component``/``value`` rows, keeping ``job_openings`` on both."""
    return unpivot_labelled(demand_df, DEMAND_COMPONENTS, "component")


def code_list(forecast: Forecast, level: str) -> DataFrame:
    """Return the lookup rows a digit can match: at most one per character, as codes are unique."""
    return forecast[f"noc_{level}"].filter(F.length(f"{level}_num") <= 1)


def code_labels(forecast: Forecast) -> DataFrame:
    """Union both code lists into ``level``, ``code`` and ``label`` columns."""
    return union_all(
        code_list(forecast, level).selectExpr(
            *forecast.scope,
            f"'{level}' AS level",
            f"{level}_num AS code",
            f"{level} AS label",
        )
        for level in CODE_DIGIT_POSITIONS
    )


def labels_by_code(labels_df: DataFrame) -> dict[str, dict[str, str]]:
    """Collect one forecast's :func:`code_labels` into a dict keyed by level, then code."""
    labels = {level: {} for level in CODE_DIGIT_POSITIONS}
    for row in labels_df.collect():
        labels[row.level][row.code] = row.label
    return labels


def classify_occupations(df: DataFrame, forecast: Forecast) -> DataFrame:
    """Label each ``noc`` from the forecast's code lists. Unmatched digits get a null label."""
    for level, position in CODE_DIGIT_POSITIONS.items():
        if f"noc_{level}" in forecast:
            join_key = f"{level}_num"
            labels_df = code_list(forecast, level)
            # Broadcast only a single code list; the combined lists of many releases are unbounded.
            labels_df = labels_df if forecast.scope else F.broadcast(labels_df)
            df = df.withColumn(join_key, extract_code_digit("noc", position))
            df = df.join(labels_df, [*forecast.scope, join_key], "left").drop(join_key)
    return df


def source_industry_names(forecast: Forecast) -> DataFrame:
    """Return the ``source_industry`` of every row in the forecast's industry sheets."""
    return union_all(
        forecast[name].select(
            *forecast.scope, F.col("industry").alias("source_industry")
        )
        for name in INDUSTRY_SHEETS
        if name in forecast
    )


def official_industries(forecast: Forecast) -> DataFrame:
    """The mapping's distinct pairs of a named ``industry`` and its ``aggregate_industry``."""
    mapping_df = forecast["industry_mapping"].withColumnRenamed(
        "industry_name", "industry"
    )
    return mapping_df.filter(F.col("industry").isNotNull()).distinct()


def match_industries(forecast: Forecast) -> DataFrame:
    """Fuzzy-match each source industry name to all mapping entries within an edit distance of two.

    ``first_listing`` flags one entry per official name, to deduplicate names in several sectors.
    """
    scope = forecast.scope
    mapping_df = forecast["industry_mapping"].withColumnRenamed(
        "industry_name", "industry"
    )
    matches_df = fuzzy_match_keys(
        source_industry_names(forecast),
        mapping_df,
        "source_industry",
        "industry",
        scope,
    )
    industry_window = Window.partitionBy(*scope, "industry").orderBy(
        "aggregate_industry"
    )
    is_first_listing = F.row_number().over(industry_window) == 1
    official_df = official_industries(forecast).withColumn(
        "first_listing", is_first_listing
    )
    return materialize(
        matches_df.drop("distance").join(official_df, [*scope, "industry"])
    )


def classify_industries(
    df: DataFrame, matches_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join each row to all matches of its ``industry``. Unmatched rows get null labels."""
    source_df = df.withColumnRenamed("industry", "source_industry")
    return join_lookup(source_df, matches_df, [*scope, "source_industry"]).fillna(
        True, "first_listing"
    )


def occupation_fact(forecast: Forecast, sheet: str) -> DataFrame:
    return classify_occupations(
        _preaggregate_sheet(forecast, sheet, OCCUPATION_SERIES_KEYS), forecast
    )


def industry_fact(forecast: Forecast, sheet: str, matches_df: DataFrame) -> DataFrame:
    df = _preaggregate_sheet(forecast, sheet, INDUSTRY_SERIES_KEYS)
    return classify_industries(df, matches_df, forecast.scope)


def _preaggregate_sheet(
    forecast: Forecast, sheet: str, series_keys: Sequence[str]
) -> DataFrame:
    """Aggregate a demand sheet per series. Employment sheets are returned unchanged."""
    df = forecast[sheet]
    return (
        horizon_demand(df, [*forecast.scope, *series_keys])
        if sheet in DEMAND_SHEETS
        else df
    )


def build_facts(forecast: Forecast) -> dict[str, DataFrame]:
    """Build the wide fact table for each sheet in the forecast, matching industry names only once."""
    facts = {
        s: occupation_fact(forecast, s) for s in OCCUPATION_SHEETS if s in forecast
    }
    if "industry_mapping" in forecast:
        matches_df = (
            match_industries(forecast) if forecast.matches is None else forecast.matches
        )
        facts |= {
            s: industry_fact(forecast, s, matches_df)
            for s in INDUSTRY_SHEETS
            if s in forecast
        }
    return facts


def roll_up_fact(fact_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum a wide fact table or an existing rollup to a coarser grain, ignoring missing values.

    Employment rollups also get a ``complete`` flag, true if no base-year value was missing.
    """
    if "job_openings" in fact_df.columns:
        return fact_df.groupBy(*keys).agg(
            *(sum_skip_missing(name).alias(name) for name in DEMAND_MEASURES)
        )
    is_complete = (
        F.col("complete")
        if "complete" in fact_df.columns
        else F.col("base_value").isNotNull()
    )
    return fact_df.groupBy(*keys, "base_year", "span").agg(
        sum_skip_missing("base_value").alias("base_value"),
        sum_skip_missing("final_value").alias("final_value"),
        F.bool_and(is_complete).alias("complete"),
    )


def build_long_fact(forecast: Forecast, sheet: str) -> DataFrame:
    """Build a fact with one row per component or year, plus null-padded unmatched lookup entries."""
    source_df = (
        filter_demand_variables(forecast[sheet])
        if sheet in DEMAND_SHEETS
        else forecast[sheet]
    )
    if sheet in INDUSTRY_SHEETS:
        mapping_df = forecast["industry_mapping"]
        matches_df = match_industries(
            Forecast({sheet: source_df, "industry_mapping": mapping_df})
        )
        fact_df = industry_fact(forecast, sheet, matches_df)
        columns = INDUSTRY_COLUMNS
        official_df = official_industries(forecast)
        unmatched_dfs = [
            unmatched_lookup_entries(official_df, matches_df, official_df.columns)
        ]
    else:
        fact_df = occupation_fact(forecast, sheet)
        columns = OCCUPATION_COLUMNS
        unmatched_dfs = [
            _unused_labels(source_df, forecast, level) for level in CODE_DIGIT_POSITIONS
        ]
    if sheet in DEMAND_SHEETS:
        padded_df = union_all([fact_df, *unmatched_dfs])
        return unpivot_components(padded_df).select(
            *columns, "component", "value", "job_openings"
        )
    return union_all([unpivot_years(fact_df, columns), *unmatched_dfs])


def _unused_labels(df: DataFrame, forecast: Forecast, level: str) -> DataFrame:
    join_key = f"{level}_num"
    used_codes_df = df.select(
        extract_code_digit("noc", CODE_DIGIT_POSITIONS[level]).alias(join_key)
    )
    return unmatched_lookup_entries(
        forecast[f"noc_{level}"], used_codes_df, [join_key]
    ).select(level)


def _read_long_fact(
    spark: SparkSession, folder: str, sheet: str, *lookups: str
) -> DataFrame:
    return build_long_fact(Forecast.read(spark, folder, [sheet, *lookups]), sheet)


def build_demand_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Return horizon expansion and replacement demand per occupation and area, with group and tier."""
    return _read_long_fact(spark, folder, "demand_occupation", *CODE_LISTS)


def build_demand_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return horizon expansion and replacement demand per industry, area and fuzzy name match."""
    return _read_long_fact(spark, folder, "demand_industry", "industry_mapping")


def build_employment_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Return all yearly employment values per occupation and area, with group and tier."""
    return _read_long_fact(spark, folder, "employment_occupation", *CODE_LISTS)


def build_employment_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return all yearly employment values per industry, area and fuzzy name match."""
    return _read_long_fact(spark, folder, "employment_industry", "industry_mapping")
