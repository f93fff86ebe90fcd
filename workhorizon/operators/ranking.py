"""Row numbering and top-k within groups of any size.

A window function sorts each group in a single task. These operators use windows only where group
size is bounded, and otherwise split each group across as many tasks as it needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workhorizon.execution import materialize, shuffle_partitions
from workhorizon.functions.aggregates import nan_to_null
from workhorizon.operators.joins import null_safe_join
from workhorizon.operators.slicing import SortKey, slice_large_groups

ROWS_PER_SUBTOTAL = 10_000


def sort_keys(table: DataFrame, order: Sequence[str]) -> list[Column]:
    """Build sort expressions; a ``-`` prefix means descending. Null and NaN tie and sort last."""
    return [SortKey.of(table, spec).ordering() for spec in order]


def number_small_groups(
    table: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group. Each group must fit in a single task."""
    window = Window.partitionBy(*keys)
    row_number = (
        F.row_number().over(window.orderBy(*sort_keys(table, order))).cast("bigint")
    )
    return table.withColumns(
        {name: row_number, **({size: F.count("*").over(window)} if size else {})}
    )


def number_rows(
    table: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number, per group or globally. Ties get consecutive numbers.

    ``size`` names an optional column for the group's row count. Full rows are shuffled once.
    The sort keys are scanned up to twice beforehand to split large groups into slices, so
    materialize the input first if it is much more expensive to compute than to read.
    """
    sliced_df = slice_large_groups(
        table, keys, [SortKey.of(table, spec) for spec in order]
    )
    if sliced_df is None:
        return number_small_groups(table, keys, order, name, size)
    numbered_df = number_small_groups(
        sliced_df, ["_task", "_slice", *keys], order, name, size
    )
    slice_row_number = F.col(name)
    overflow_error = F.raise_error(
        F.lit("the sort keys changed while rows were numbered; store them")
    )
    row_number = F.when(
        slice_row_number > F.col("_counted.rows"), overflow_error
    ).otherwise(slice_row_number + F.zeroifnull("_counted.before"))
    size_cols = {size: F.coalesce("_counted.total", size)} if size else {}
    return numbered_df.withColumns({name: row_number, **size_cols}).drop(
        "_task", "_slice", "_counted"
    )


def with_exclusive_prefix_sum(
    table: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, using per-chunk subtotals."""
    numbered_df = number_rows(table, keys, order, "_number")
    chunked_df = materialize(
        numbered_df.withColumn("_run", F.floor(F.col("_number") / ROWS_PER_SUBTOTAL))
    )

    def sum_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(value).over(window))

    chunk_keys = [*keys, "_run"]
    subtotals_df = chunked_df.groupBy(*chunk_keys).agg(F.sum(value).alias(value))
    offsets_df = subtotals_df.select(
        *chunk_keys, sum_preceding(keys, "_run").alias("_start")
    )
    joined_df = null_safe_join(chunked_df, offsets_df, chunk_keys, "inner")
    prefix_sum = F.col("_start") + sum_preceding(chunk_keys, "_number")
    return joined_df.withColumn(name, prefix_sum).drop("_number", "_run", "_start")


def top_with_ties(
    table: DataFrame, keys: Sequence[str], measure: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group by ``measure``, including all ties at the cutoff.

    Null and NaN rank last, so they appear only in groups with too few other rows. Rows are first
    ranked within salted subgroups to prune them before the shuffle. The final ranking uses only
    each subgroup's distinct measures and their counts, so a large tie never ends up in one task.
    """
    salted_keys = [*keys, "_heat"]
    measure_desc = F.desc_nulls_last("_measure")
    salted_df = table.withColumns(
        {
            "_heat": F.spark_partition_id() % shuffle_partitions(table.sparkSession),
            "_measure": nan_to_null(measure),
        }
    )
    ranked_df = salted_df.withColumn(
        "_rank", F.rank().over(Window.partitionBy(*salted_keys).orderBy(measure_desc))
    )
    candidates_df = materialize(ranked_df.filter(F.col("_rank") <= count).drop("_rank"))
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(measure_desc)
    )
    tie_count = F.sum("_rows").over(Window.partitionBy(*keys, "_measure"))
    top_measures_df = (
        candidates_df.groupBy(*salted_keys, "_measure")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_better", cumulative_count - tie_count)
        .filter(F.col("_better") < count)
    )
    return null_safe_join(
        candidates_df, top_measures_df, [*salted_keys, "_measure"], "left_semi"
    ).drop("_heat", "_measure")


def balanced_range_filters(table: DataFrame, key: str, count: int) -> list[Column]:
    """Build up to ``count`` filters that split a numeric key into ranges of similar row counts.

    Unlike hash filters, range filters can be pushed down to the scan of any table with the key.
    """
    fractions = [index / count for index in range(1, count)]
    if not fractions:
        return [F.lit(True)]
    boundaries = table.agg(F.percentile_approx(key, fractions, 100 * count)).first()[0]
    filters, lower_bound_filter = [], F.lit(True)
    for boundary in sorted(set(boundaries or [])):
        filters.append(lower_bound_filter & (F.col(key) <= boundary))
        lower_bound_filter = F.col(key) > boundary
    return [*filters, lower_bound_filter]
