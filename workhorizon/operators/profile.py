"""Detect constant columns in a single pass, without counting distinct values."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.functions.aggregates import has_multiple_values
from workhorizon.functions.columns import quoted


class ColumnProfile(NamedTuple):
    column_name: str
    is_constant: bool
    null_count: int
    kept: bool


def drop_constant(
    df: DataFrame, keep: Collection[str] = ()
) -> tuple[DataFrame, list[ColumnProfile]]:
    """Drop constant columns not in ``keep``; return the result and a profile of each input column.

    Null counts as a value: an all-null column is constant, but one mixing nulls and a value is not.
    """
    stats = df.agg(
        F.array(*(~has_multiple_values(name) for name in df.columns)),
        F.array(*(F.expr(f"count_if({quoted(name)} IS NULL)") for name in df.columns)),
    ).first()
    profiles = [
        ColumnProfile(
            name, is_constant, null_count, kept=not is_constant or name in keep
        )
        for name, is_constant, null_count in zip(df.columns, *stats)
    ]
    return df.select(*(quoted(p.column_name) for p in profiles if p.kept)), profiles
