"""Approximate frequent-value detection using sketches and sampling instead of exact counts."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import shuffle_partitions

# Enough to detect every value with a frequency of at least 1 in 4,000 rows.
SKETCH_COUNTERS = 24_000
# At this expected sample count, the probability of observing fewer than half is 1 in 5,000.
EXPECTED_SAMPLE_HITS = 40


class HeavyHitters(NamedTuple):
    """The total row count (``rows``) and an upper bound on the count of each frequent value.

    Values missing from ``estimates`` occur in at most ``most_unlisted`` rows.
    """

    rows: int
    estimates: dict[int, int]
    most_unlisted: float


def heavy_hitters(
    table: DataFrame, name: str, counters: int = SKETCH_COUNTERS
) -> HeavyHitters:
    """Find all values of a bigint column that occur in more than ``6 / counters`` of the rows.

    Less frequent values may also be returned. Each task builds a Misra-Gries sketch, and only the
    sketches are shuffled. They are merged in two stages so that no single task merges them all.
    """
    num_merge_groups = math.isqrt(shuffle_partitions(table.sparkSession))
    sketches_df = (
        table.select(
            F.col(name).alias("value"),
            (F.spark_partition_id() % num_merge_groups).alias("lane"),
        )
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {counters}) sketch"),
            F.expr("count(*) rows"),
        )
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {counters})"
    )
    # Without a grouping key, Spark fails on a partition that has no sketch to merge.
    merged_rows = (
        sketches_df.groupBy(F.lit(True))
        .agg(F.sum("rows"), F.expr(top_k_expr))
        .collect()
    )
    _, row_count, estimates = merged_rows[0] if merged_rows else (None, 0, [])
    return HeavyHitters(row_count, dict(estimates), 6 * row_count / counters)


def sample_frequent_values(table: DataFrame, name: str, min_rows: float) -> DataFrame:
    """Find, with high probability, all values that occur in at least ``min_rows`` rows.

    This works at any relative frequency. Only a sample is shuffled, and the sampling fraction
    decreases as ``min_rows`` grows. Some less frequent values may also be returned.
    """
    fraction = EXPECTED_SAMPLE_HITS / max(min_rows, EXPECTED_SAMPLE_HITS)
    sample_counts_df = (
        table.select(name)
        .sample(fraction, seed=0)
        .groupBy(name)
        .agg(F.expr("count(*) _draws"))
    )
    return sample_counts_df.filter(F.col("_draws") >= fraction * min_rows / 2).select(
        name
    )
