"""Chart display attributes: pie slice shares, category sort order and tooltips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.functions.formats import (
    component_caption,
    format_count,
    format_percent,
    format_measure_tooltip,
    round_half_even,
)
from workhorizon.operators.ranking import number_rows
from workhorizon.operators.selection import exact_median
from workhorizon.plans.forecast import measures
from workhorizon.plans.forecast.facts import horizon_demand, roll_up_fact
from workhorizon.plans.forecast.inputs import (
    OCCUPATION_SERIES_KEYS,
    Forecast,
    read_input,
)


def with_pie_shares(slices_df: DataFrame, pie_keys: Sequence[str]) -> DataFrame:
    """Add each slice's ``rounded`` value and its ``share`` of the pie total.

    Each pie is expected to have only a few slices. Negative slices cannot be rendered, so they
    get a null share and are excluded from the total.
    """
    rounded_value = round_half_even("value").cast("bigint")
    non_negative_value = F.when(rounded_value >= 0, rounded_value)
    pie_total = F.sum(non_negative_value).over(Window.partitionBy(*pie_keys))
    return slices_df.withColumns(
        {"rounded": rounded_value, "share": F.try_divide(non_negative_value, pie_total)}
    )


def order_categories(
    df: DataFrame, category_column: str, value_column: str, chart: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null category's ``median_value`` and its ``ordinal`` by median per chart."""
    non_null_df = df.filter(F.col(category_column).isNotNull())
    medians_df = materialize(
        exact_median(
            non_null_df, [*chart, category_column], value_column, "median_value"
        )
    )
    return number_rows(medians_df, chart, ["median_value", category_column], "ordinal")


def _occupation_bars(spark: SparkSession, folder: str) -> DataFrame:
    demand_df = read_input(spark, folder, "demand_occupation")
    return measures.openings(horizon_demand(demand_df, OCCUPATION_SERIES_KEYS))


def pie_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pie shares per area: expansion vs. replacement, and own vs. other employment."""
    forecast = Forecast.read(
        spark, folder, ["demand_occupation", "employment_occupation"]
    )
    demand_df = horizon_demand(forecast["demand_occupation"], OCCUPATION_SERIES_KEYS)
    openings_df = measures.openings(roll_up_fact(demand_df, ["area"]))
    employment_df = measures.own_and_other(
        roll_up_fact(forecast["employment_occupation"], ["area"])
    )
    slices_df = openings_df.selectExpr(
        "'openings' AS pie", "area", "component AS slice", "value"
    ).union(employment_df.selectExpr("'employment'", "area", "slice", "value"))
    return with_pie_shares(slices_df, ["pie", "area"]).drop("value")


def order_by_median(spark: SparkSession, folder: str) -> DataFrame:
    """Rank occupation titles by the median of their demand components across all areas."""
    return order_categories(_occupation_bars(spark, folder), "description", "value")


def component_captions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tooltip for each bar in the openings-by-occupation chart."""
    caption = component_caption("description").alias("caption")
    return _occupation_bars(spark, folder).select(
        *OCCUPATION_SERIES_KEYS, "component", caption
    )


def measure_captions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each occupation's tooltips for the employment and growth charts."""
    employment_df = read_input(spark, folder, "employment_occupation")
    return measures.growth(
        measures.aggregate_employment_endpoints(employment_df, OCCUPATION_SERIES_KEYS)
    ).select(
        *OCCUPATION_SERIES_KEYS,
        format_measure_tooltip(
            "description", "value", format_count("base_value")
        ).alias("employment_caption"),
        format_measure_tooltip("description", "value", format_percent("value")).alias(
            "growth_caption"
        ),
    )
