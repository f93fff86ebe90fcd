"""Aggregate functions with explicit null and NaN handling.

Spark's built-in ``sum`` skips nulls, returns null for an all-null group, and propagates NaN.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from workhorizon.functions.columns import ColumnOrName, as_column, row_hash


def nan_to_null(value: ColumnOrName) -> Column:
    return F.nanvl(as_column(value), F.lit(None))


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is positive and not NaN. In Spark, ``> 0`` alone is true for NaN."""
    value = as_column(value)
    return (value > 0) & ~F.isnan(value)


def is_finite(value: ColumnOrName) -> Column:
    return F.abs(as_column(value)) < math.inf


def sum_strict(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the rows matching ``where``. Return null if any is null or NaN, or if no rows match."""
    # NaN propagates missing values through the partial sums, which avoids a second aggregate.
    term = F.coalesce(as_column(value), F.lit(math.nan))
    return nan_to_null(F.sum(term if where is None else F.when(where, term)))


def sum_skip_missing(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the rows matching ``where``, ignoring null and NaN. Return 0 if no values remain."""
    term = nan_to_null(value)
    return F.coalesce(F.sum(term if where is None else F.when(where, term)), F.lit(0.0))


def deterministic_sum(value: ColumnOrName) -> Column:
    """Sum non-null values with a bitwise identical result in any row order; null if there are none.

    Each value is split at fixed binary positions into 24-bit chunks, which sum without rounding
    error for a billion terms between 1e-13 and 1e14. A single value, with or without additional
    zeros, is returned unchanged.
    """
    remainder, chunk_sums = as_column(value), []
    for scale in (2.0**exponent for exponent in range(24, -73, -24)):
        chunk = F.rint(remainder / scale) * scale
        chunk_sums.append(F.sum(chunk))
        remainder = remainder - chunk
    return reduce(operator.add, reversed(chunk_sums), F.sum(remainder))


def sum_finite(value: ColumnOrName) -> Column:
    """Sum the finite values as a control total for any measure. Return 0 if there are none."""
    return sum_skip_missing(value, where=is_finite(value))


def has_multiple_values(*column_names: str) -> Column:
    """Check whether a group's rows differ in any of the given columns, treating null as a value.

    Comparing min and max hashes needs two numbers per group; a distinct count needs a shuffle.
    """
    hash_col = row_hash(*column_names)
    return ~F.min(hash_col).eqNullSafe(F.max(hash_col))
