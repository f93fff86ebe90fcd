"""The three measures computed at every grain: job openings, current employment and growth.

Each function takes a wide fact table, or a rollup of one, and the forecast's scope columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.functions.aggregates import is_positive, sum_strict
from workhorizon.functions.growth import compound_growth
from workhorizon.functions.text import if_else, unite
from workhorizon.operators.joins import with_group_aggregates
from workhorizon.operators.ranking import top_with_ties
from workhorizon.operators.reshape import unpivot_labelled
from workhorizon.plans.forecast.facts import (
    INDUSTRY_COLUMNS,
    OCCUPATION_COLUMNS,
    unpivot_components,
)
from workhorizon.plans.forecast.inputs import EXPANSION

# The two chart colours.
LIGHT_COLOUR = "#8abbe8"
DARK_COLOUR = "#2a2d64"

TOP_INDUSTRIES = 50

Scope = Sequence[str]


def openings(demand: DataFrame, scope: Scope = ()) -> DataFrame:
    """Filter to rows with positive job openings and unpivot their two demand components."""
    components_df = unpivot_components(demand.filter(is_positive("job_openings")))
    return components_df.withColumn(
        "colour", if_else(F.col("component") == EXPANSION, LIGHT_COLOUR, DARK_COLOUR)
    )


def employment(rows: DataFrame, scope: Scope = ()) -> DataFrame:
    """Add each row's base-year employment as ``value``."""
    return rows.withColumns(
        {
            "year": F.col("base_year"),
            "value": F.col("base_value"),
            "colour": F.lit(LIGHT_COLOUR),
        }
    )


def growth(rows: DataFrame, scope: Scope = ()) -> DataFrame:
    """Add each row's compound annual growth rate from the base year to the final year as ``value``."""
    rate = compound_growth("base_value", "final_value", "span")
    return rows.withColumns({"value": rate, "colour": F.lit(LIGHT_COLOUR)})


def aggregate_employment_endpoints(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum base-year and final-year employment per series. A sum is null if any of its values is."""
    return rows.groupBy(*keys, "span").agg(
        sum_strict("base_value").alias("base_value"),
        sum_strict("final_value").alias("final_value"),
    )


def own_and_other(areas: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return two ``slice`` rows per area: its base-year employment and the remainder of the total.

    The largest area is treated as the total. A missing value makes its area's employment null,
    along with every remainder, since that area might have been the largest.
    """
    own_df = areas.select(
        *scope, "area", F.when(F.col("complete"), F.col("base_value")).alias("own")
    )
    largest = F.when(F.count("own") == F.count("*"), F.max("own"))
    slices_df = with_group_aggregates(own_df, scope, largest=largest).withColumn(
        "other", F.expr("largest - own")
    )
    is_own = F.col("slice") == "own"
    area_label = F.when(is_own, F.col("area")).otherwise("All other regions")
    return unpivot_labelled(
        slices_df, {"own": "own", "other": "other"}, "slice"
    ).withColumns(
        {
            "label": unite(F.lit("Employment"), area_label),
            "colour": if_else(is_own, LIGHT_COLOUR, DARK_COLOUR),
        }
    )


def occupation_employment(fact: DataFrame, scope: Scope = ()) -> DataFrame:
    return employment(fact.filter(is_positive("base_value")))


def occupation_growth(fact: DataFrame, scope: Scope = ()) -> DataFrame:
    return growth(aggregate_employment_endpoints(fact, [*scope, *OCCUPATION_COLUMNS]))


def top_openings(fact: DataFrame, scope: Scope = ()) -> DataFrame:
    return openings(
        _select_top_industries(
            fact.filter(is_positive("job_openings")), scope, "job_openings"
        )
    )


def top_employment(fact: DataFrame, scope: Scope = ()) -> DataFrame:
    industries_df = fact.select(*scope, *INDUSTRY_COLUMNS, "base_year", "base_value")
    return employment(_select_top_industries(industries_df, scope, "base_value"))


def top_growth(fact: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return each area's top industries by growth, ranking those in several sectors only once."""
    keys = [*scope, "area", "source_industry", "industry"]
    growth_df = growth(
        aggregate_employment_endpoints(fact.filter("first_listing"), keys)
    )
    return _select_top_industries(
        growth_df.select(*keys, "value", "colour"), scope, "value"
    )


def _select_top_industries(
    industries_df: DataFrame, scope: Scope, measure: str
) -> DataFrame:
    return top_with_ties(industries_df, [*scope, "area"], measure, TOP_INDUSTRIES)
