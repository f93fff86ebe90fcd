"""Exact medians for groups of any size, using selection instead of a full sort.

A quantile sketch gives lower and upper bounds that bracket each median. Clamping values to these
bounds preserves the median, so values outside them are only counted, and only the distinct values
within them are shuffled and sorted. Any number of duplicates collapses to a single entry.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.functions.aggregates import nan_to_null
from workhorizon.operators.joins import join_lookup

QUANTILE_STEPS = 512
MAX_BRACKETED = 200_000

# The two middle values span at most two quantile steps; sketch error adds 1.5 steps on each side.
_STEPS_PER_BRACKET = 6


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_sorted: int = MAX_BRACKETED,
) -> DataFrame:
    """Return each group's exact median, ignoring null and NaN, or null if no values remain.

    No task holds more than about ``max_sorted`` values of a group. This takes two passes over the
    input, plus one for each further 85-fold increase in group size.
    """
    values_df = df.select(*keys, nan_to_null(value_col).cast("double").alias("_value"))
    bracketed_df = bracket_medians(values_df, keys, max_sorted)
    clamped = F.when(
        F.col("_value").isNotNull(), F.least(F.greatest("_value", "_low"), "_high")
    )
    return bracketed_df.groupBy(*keys).agg(F.median(clamped).alias(output_col))


def bracket_medians(
    values_df: DataFrame, keys: Sequence[str], max_inside: int
) -> DataFrame:
    """Add narrow ``_low`` and ``_high`` bounds around each group's median ``_value``."""
    default_bounds = {"_low": -math.inf, "_high": math.inf}
    bracketed_df = values_df.withColumns(
        {name: F.lit(bound) for name, bound in default_bounds.items()}
    )
    refine_threshold = max(max_inside // _STEPS_PER_BRACKET, 1) * QUANTILE_STEPS
    while True:
        bounds_df = materialize(_narrow_brackets(bracketed_df, keys))
        bracketed_df = join_lookup(values_df, bounds_df.drop("_inside"), keys).fillna(
            default_bounds
        )
        if bounds_df.filter(F.col("_inside") > refine_threshold).isEmpty():
            return bracketed_df


def _narrow_brackets(bracketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tighten the bounds using a sketch of the values between them, counted in ``_inside``.

    Groups with at most ``QUANTILE_STEPS`` values are omitted, so they remain unbounded.
    """
    value, num_steps = F.col("_value"), QUANTILE_STEPS
    value_in_bounds = F.when((F.col("_low") < value) & (value < F.col("_high")), value)
    fractions = F.from_json(
        F.lit(str([n / num_steps for n in range(num_steps + 1)])), "array<double>"
    )
    sketch_df = bracketed_df.groupBy(*keys, "_low", "_high").agg(
        F.count(value).alias("_size"),
        F.count_if(value <= F.col("_low")).alias("_below"),
        F.count(value_in_bounds).alias("_inside"),
        F.percentile_approx(value_in_bounds, fractions, 2 * num_steps).alias(
            "_quantiles"
        ),
    )

    def rank_to_step(rank: str) -> Column:
        return F.expr(f"try_divide({rank} - _below, _inside) * {num_steps}")

    def get_quantile(step: Column, min_step: int, max_step: int) -> Column:
        return F.get(
            "_quantiles", F.least(F.greatest(step, F.lit(min_step)), F.lit(max_step))
        )

    # An out-of-range step returns null, which leaves that bound unchanged.
    low = get_quantile(F.floor(rank_to_step("(_size - 1) DIV 2")) - 1, -1, num_steps)
    high = get_quantile(F.ceil(rank_to_step("_size DIV 2 + 1")) + 1, 0, num_steps + 1)
    return sketch_df.filter(F.col("_size") > num_steps).select(
        *keys,
        F.coalesce(low, "_low").alias("_low"),
        F.coalesce(high, "_high").alias("_high"),
        "_inside",
    )
