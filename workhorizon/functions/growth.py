"""Growth rate arithmetic that does not raise for any numeric input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from workhorizon.functions.columns import ColumnOrName, as_column


def ieee_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two columns, returning signed infinity for a zero divisor and NaN for 0 / 0."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    return F.when(divisor == 0, dividend * math.inf).otherwise(dividend / divisor)


def compound_growth(
    start: ColumnOrName, end: ColumnOrName, span: ColumnOrName
) -> Column:
    """Return the compound annual growth rate (CAGR) from ``start`` to ``end`` over ``span`` years.

    Growth from zero is infinite, or NaN if ``end`` is also zero. The rate is undefined for a sign
    change over multiple years, which also returns NaN. A null input returns null.
    """
    ratio = ieee_divide(end, start)
    span = as_column(span)
    annual_factor = F.pow(ratio, F.try_divide(F.lit(1.0), span))
    return (
        F.when(span <= 1, ratio).when(ratio < 0, math.nan).otherwise(annual_factor) - 1
    )


def snap_to_zero(value: ColumnOrName, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    value = as_column(value)
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)
