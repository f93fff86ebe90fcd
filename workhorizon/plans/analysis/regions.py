"""Regional analyses comparing local areas with the total area and with each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.functions.aggregates import is_positive
from workhorizon.functions.growth import snap_to_zero
from workhorizon.operators.balancing import fit_margins
from workhorizon.operators.joins import join_computed_lookup, with_group_aggregates
from workhorizon.operators.neighbours import nearest_neighbours
from workhorizon.operators.reshape import union_all
from workhorizon.plans.forecast.facts import CODE_LISTS, code_list, occupation_fact
from workhorizon.plans.forecast.inputs import TOTAL_AREA, Forecast, read_input

EFFECT_TOLERANCE = 1e-6
BALANCING_CYCLES = 10
# 2^14 registers give a HyperLogLog sketch a standard error under 1%.
SKETCH_PRECISION = 14


def _filter_positive_employment(df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows with positive base-year employment and no null keys."""
    return df.filter(is_positive("base_value")).dropna(subset=list(keys))


def _sum_base_employment(df: DataFrame, *keys: str) -> DataFrame:
    return (
        _filter_positive_employment(df, *keys)
        .groupBy(*keys)
        .agg(F.sum("base_value").alias("employment"))
    )


def _split_local_and_total(
    df: DataFrame, total_area: str
) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("area") != total_area), df.filter(
        F.col("area") == total_area
    )


def location_quotients(
    spark: SparkSession, folder: str, total_area: str = TOTAL_AREA
) -> DataFrame:
    """Divide each occupation's share of local employment by its share in the total area."""
    employment_df = _filter_positive_employment(
        read_input(spark, folder, "employment_occupation"), "noc", "area"
    )
    local_df, total_df = _split_local_and_total(employment_df, total_area)
    total_shares_df = with_group_aggregates(
        _sum_base_employment(total_df, "noc"), [], everyone=F.sum("employment")
    ).selectExpr("noc", "employment / everyone AS total_share")
    area_totals_df = _sum_base_employment(local_df, "area").toDF("area", "everyone")
    area_occupations_df = join_computed_lookup(
        _sum_base_employment(local_df, "area", "noc"), area_totals_df, ["area"]
    )
    return join_computed_lookup(
        area_occupations_df, total_shares_df, ["noc"]
    ).selectExpr(
        "area",
        "noc",
        "employment",
        "employment / everyone AS local_share",
        "total_share",
        "employment / everyone / total_share AS quotient",
    )


def shift_share(
    spark: SparkSession, folder: str, total_area: str = TOTAL_AREA
) -> DataFrame:
    """Decompose each local area's employment change into overall, occupation-mix and local effects.

    The effects are linear, so local rows do not need to be pre-aggregated by occupation.
    """
    employment_df = read_input(spark, folder, "employment_occupation")
    complete_df = employment_df.select(
        "noc", "area", "base_value", "final_value"
    ).dropna()
    local_df, total_df = _split_local_and_total(complete_df, total_area)
    base_value = F.col("base_value")
    final_value = F.col("final_value")
    growth_rate = F.when(
        F.sum(base_value) > 0, F.sum(final_value) / F.sum(base_value) - 1
    )
    with_rates_df = join_computed_lookup(
        local_df, total_df.groupBy("noc").agg(growth_rate.alias("own_rate")), ["noc"]
    )
    with_rates_df = with_rates_df.withColumn(
        "overall_rate", total_df.agg(F.zeroifnull(growth_rate)).scalar()
    )
    overall_rate = F.col("overall_rate")
    occupation_rate = F.coalesce("own_rate", "overall_rate")
    effects = {
        "overall_effect": base_value * overall_rate,
        "mix_effect": base_value * (occupation_rate - overall_rate),
        "local_effect": final_value - base_value * (1 + occupation_rate),
    }
    return with_rates_df.groupBy("area").agg(
        F.sum(base_value).alias("employment"),
        F.sum(final_value - base_value).alias("employment_change"),
        *(
            snap_to_zero(F.sum(effect), EFFECT_TOLERANCE).alias(name)
            for name, effect in effects.items()
        ),
    )


def balance_regional_employment(
    spark: SparkSession, folder: str, total_area: str = TOTAL_AREA
) -> DataFrame:
    """Balance local base-year employment using ten cycles of iterative proportional fitting.

    Area targets come from the industry sheet, and occupation targets from the total area.
    An area or occupation without a target uses its original sum.
    """
    forecast = Forecast.read(
        spark, folder, ["employment_occupation", "employment_industry"]
    )
    employment_df = materialize(
        _sum_base_employment(forecast["employment_occupation"], "noc", "area")
    )
    local_df, total_df = _split_local_and_total(employment_df, total_area)
    cells_df = original_df = local_df.withColumnRenamed("employment", "original")
    area_totals_df = _sum_base_employment(forecast["employment_industry"], "area")
    for key, targets_df in (("area", area_totals_df), ("noc", total_df)):
        target = F.coalesce(F.sum("employment"), F.sum("original")).alias(
            f"{key}_target"
        )
        cells_df = join_computed_lookup(
            cells_df,
            union_all([targets_df, original_df]).groupBy(key).agg(target),
            [key],
        )
    balanced_df = fit_margins(cells_df, "original", "area", "noc", BALANCING_CYCLES)
    return balanced_df.select("noc", "area", "original", "balanced")


def approx_occupation_counts(
    spark: SparkSession, folder: str, total_area: str = TOTAL_AREA
) -> DataFrame:
    """Estimate distinct occupations with positive employment, cubed by local area and broad group.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser levels.
    """
    forecast = Forecast.read(spark, folder, ["employment_occupation", "noc_broad"])
    employment_df = _filter_positive_employment(
        occupation_fact(forecast, "employment_occupation"), "noc"
    )
    levels = F.lit(["area_broad", "area", "broad", "all"])
    return (
        employment_df.filter(F.col("area") != total_area)
        .groupBy("area", "broad")
        .agg(
            F.sum("base_value").alias("employment"),
            F.hll_sketch_agg(F.xxhash64("noc"), SKETCH_PRECISION).alias("codes"),
        )
        .cube("area", "broad")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("employment").alias("employment"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("occupation_count"),
        )
        .select("level", "area", "broad", "employment", "occupation_count")
    )


def similar_areas(
    spark: SparkSession, folder: str, total_area: str = TOTAL_AREA, count: int = 5
) -> DataFrame:
    """Find each local area's nearest neighbours by employment mix across broad groups and tiers."""
    forecast = Forecast.read(spark, folder, ["employment_occupation", *CODE_LISTS])
    local_df = occupation_fact(forecast, "employment_occupation").filter(
        F.col("area") != total_area
    )
    # The two code lists fix the profile vector's length; a label pair's positions give its index.
    broad_labels, teer_labels = (
        sorted({row[level] for row in code_list(forecast, level).collect()})
        for level in ("broad", "teer")
    )
    broad_index, teer_index = (
        F.array_position(F.lit(labels), F.col(level)) - 1
        for level, labels in (("broad", broad_labels), ("teer", teer_labels))
    )
    feature_indices = list(range(max(len(broad_labels) * len(teer_labels), 1)))
    pivoted_df = (
        _filter_positive_employment(local_df, "broad", "teer")
        .withColumn("slot", broad_index * len(teer_labels) + teer_index)
        .groupBy("area")
        .pivot("slot", feature_indices)
        .sum("base_value")
    )
    features_sql = ", ".join(f"coalesce(`{index}`, 0D)" for index in feature_indices)
    profiles_df = pivoted_df.selectExpr("area", f"array({features_sql}) AS profile")
    return nearest_neighbours(profiles_df, "area", "profile", count)
