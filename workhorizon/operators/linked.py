"""Linked filters: select keys in one table and use them to cross-filter other tables."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.operators.joins import join_computed_lookup, null_safe_join


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def is_complete_key(key_cols: Sequence[str]) -> Column:
    """Check that all key columns are non-null. Incomplete keys never match."""
    return _all_of(F.col(name).isNotNull() for name in key_cols)


def composite_key(key_cols: Sequence[str]) -> Column:
    """Combine key columns into an array to avoid delimiter collisions; null if any is null."""
    return F.when(is_complete_key(key_cols), F.array(*key_cols))


def linked_filter(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    choices: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Filter ``target`` to the keys that satisfy every choice in ``source``.

    Each choice maps a ``source`` column to a value and selects the keys of the matching rows.
    With no choices, all source keys are selected. Unlike a plain filter on the target, this also
    drops rows whose key is missing from the source.
    """
    predicates = {
        name: F.col(name) == F.lit(value) for name, value in (choices or {}).items()
    }
    key_filter = is_complete_key(key_cols) & _all_of(
        p for name, p in predicates.items() if name in key_cols
    )
    non_key_filter = _all_of(
        F.bool_or(p) for name, p in predicates.items() if name not in key_cols
    )
    selected_df = (
        source.filter(key_filter)
        .groupBy(*key_cols)
        .agg(non_key_filter.alias("_picked"))
        .filter("_picked")
    )
    if predicates.keys() >= set(key_cols):
        # Every key column is fixed, so at most one key is selected and broadcasting is safe.
        return null_safe_join(
            target.filter(key_filter), F.broadcast(selected_df), key_cols, "left_semi"
        )
    return join_computed_lookup(
        target.filter(key_filter), selected_df.select(*key_cols), key_cols, "left_semi"
    )


def keys_by_choice(
    source: DataFrame, key_cols: Sequence[str], control_cols: Sequence[str]
) -> DataFrame:
    """Map each ``control`` and ``choice`` in the source to the ``link_key`` values it selects.

    Incomplete keys produce rows with a null ``link_key``. Keys are returned as rows rather than
    an array, since the number of keys per choice is unbounded.
    """
    choice_map = F.create_map(
        *(expr for name in control_cols for expr in (F.lit(name), F.col(name)))
    )
    return (
        source.select(*dict.fromkeys([*key_cols, *control_cols]))
        .distinct()
        .select(
            F.explode(choice_map).alias("control", "choice"),
            composite_key(key_cols).alias("link_key"),
        )
        .filter(F.col("choice").isNotNull())
    )


def aggregate_wildcard_selections(
    selections_df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Aggregate the keys matching each selection, treating nulls in a selection as wildcards.

    A cube pre-aggregates every wildcard combination, so one equi-join resolves each selection
    regardless of how many keys it matches. Selections with no matches get nulls.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    cube_df = keys_df.filter(is_complete_key(key_cols)).cube(*key_cols).agg(*agg_exprs)
    return join_computed_lookup(selections_df, cube_df, key_cols)
