"""Iterative proportional fitting of a sparse table to its row and column targets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.operators.joins import ReusableLookupJoin, join_lookup


def fit_margins(
    cells: DataFrame, value_col: str, row_key: str, col_key: str, cycles: int
) -> DataFrame:
    """Add ``balanced`` by alternately scaling positive values to their row and column targets.

    Each cell must carry its targets as ``<row_key>_target`` and ``<col_key>_target``. A balanced
    value is the original times one scale factor per key, so the cells are never rewritten: each
    step computes one dimension's factors from the other's and materializes only those factors.
    """
    cells = materialize(cells)

    def compute_factors(key: str, other_factor: Column, df: DataFrame) -> DataFrame:
        factor = F.max(f"{key}_target") / F.sum(F.col(value_col) * other_factor)
        return materialize(df.groupBy(key).agg(factor.alias(f"{key}_factor")))

    row_factor = F.col(f"{row_key}_factor")
    col_factor = F.col(f"{col_key}_factor")
    with_col_factors = cells.withColumn(f"{col_key}_factor", F.lit(1.0))
    with ReusableLookupJoin(cells, [row_key]) as row_join, ReusableLookupJoin(
        cells, [col_key]
    ) as col_join:
        for _ in range(cycles):
            row_factors_df = compute_factors(row_key, col_factor, with_col_factors)
            col_factors_df = compute_factors(
                col_key, row_factor, row_join.join(row_factors_df, "inner")
            )
            with_col_factors = col_join.join(col_factors_df, "inner")
        with_both_factors = join_lookup(
            with_col_factors, row_factors_df, [row_key], "inner"
        )
    balanced = F.col(value_col) * row_factor * col_factor
    return with_both_factors.select(*cells.columns, balanced.alias("balanced"))
