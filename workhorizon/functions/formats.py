"""Number formatting and tooltip text for charts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from workhorizon.functions.aggregates import is_finite
from workhorizon.functions.columns import ColumnOrName, as_column
from workhorizon.functions.text import MISSING_TEXT, or_missing, title_case


def round_half_even(value: ColumnOrName) -> Column:
    """Round to the nearest integer with ties to even, normalizing negative zero."""
    return F.rint(as_column(value)) + 0.0


def format_count(value: ColumnOrName) -> Column:
    """Format a value as an integer with thousands separators: 1234.5 becomes ``1,234``."""
    value = as_column(value)
    return _format_non_finite(value, F.format_number(round_half_even(value), 0))


def format_percent(fraction: ColumnOrName) -> Column:
    """Format as a percentage with one decimal: -0.0287 becomes ``-2.9%``. Zero is unsigned."""
    fraction = as_column(fraction)
    digits = F.regexp_replace(F.format_number(fraction * 100, 1), r",|^-(?=0\.0$)", "")
    return _format_non_finite(fraction, F.concat(digits, F.lit("%")))


def _format_non_finite(value: Column, formatted_value: Column) -> Column:
    return (
        F.when(is_finite(value), formatted_value)
        .when(value == math.inf, "Inf")
        .when(value == -math.inf, "-Inf")
        .otherwise(MISSING_TEXT)
    )


def component_caption(
    category: ColumnOrName,
    component: ColumnOrName = "component",
    value: ColumnOrName = "value",
    total: ColumnOrName = "job_openings",
) -> Column:
    """Build a stacked bar segment's tooltip from its category, bar total and component value."""
    return F.concat(
        or_missing(category),
        F.lit("\n Job Openings: "),
        format_count(total),
        F.lit("\n"),
        or_missing(component),
        F.lit(": "),
        format_count(value),
    )


def format_measure_tooltip(
    category: ColumnOrName, measure_name: str, formatted_value: Column
) -> Column:
    """Build an unstacked bar's tooltip from its category, measure name and formatted value."""
    heading = title_case(F.lit(measure_name))
    return F.concat(
        or_missing(category), F.lit("\n"), heading, F.lit(" = "), formatted_value
    )
