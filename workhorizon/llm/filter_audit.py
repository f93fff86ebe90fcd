"""Audit document filter overlap: what each filter removes, and at what cost, in every order.

The texts are read once to materialize a table of failing ids per filter; the rest is joins on ids.
The rows that pass a prefix of an order depend only on the set of filters in it, so the 600 steps
for five filters reduce to 32 prefixes. Each prefix is a bitmask, and all prefixes go through the
same joins together. They are exploded after the ids are shuffled and aggregated before the next
shuffle.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workhorizon.execution import materialize, run_concurrently, shuffle_partitions
from workhorizon.functions.columns import as_column
from workhorizon.llm.columns import text_or_empty
from workhorizon.operators.reshape import union_all

# Seven filters have 5,040 orders, which produce 35,280 rows per part.
MAX_FILTERS = 7


@dataclass(frozen=True)
class DuplicateFilter:
    """Fails rows whose ``value`` also occurs with a smaller ``doc_id``. Null counts as empty."""

    value: Column | str


@dataclass(frozen=True)
class FilterFailures:
    """Materialized ``row_id``, ``doc_id`` and ``part`` of all rows and each filter's failures."""

    rows: DataFrame
    failing: Mapping[str, DataFrame]


def find_failures(
    docs: DataFrame, filters: Mapping[str, Column | DuplicateFilter], part: Column | str
) -> FilterFailures:
    """Apply every filter to every row in one scan. A row fails when the condition is true.

    Every row gets its own ``row_id``, including duplicates and rows with a null ``doc_id``. A null
    condition passes. Rows with equal or null ids are not treated as duplicates of each other. The
    columns referenced by ``filters`` and ``part`` are read in full; other names cannot conflict.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes between 1 and {MAX_FILTERS} filters")
    filter_exprs = (
        (
            F.unhex(F.sha2(text_or_empty(rule.value), 256))
            if isinstance(rule, DuplicateFilter)
            else rule
        )
        for rule in filters.values()
    )
    result_cols = {name: f"finding_{i}" for i, name in enumerate(filters)}
    id_cols = ["row_id", "doc_id", "part"]
    evaluated = docs.select(
        F.monotonically_increasing_id(), "doc_id", as_column(part), *filter_exprs
    )
    evaluated = materialize(evaluated.toDF(*id_cols, *result_cols.values()))

    def get_failing_rows(name: str) -> DataFrame:
        result_col = result_cols[name]
        if not isinstance(filters[name], DuplicateFilter):
            return materialize(evaluated.filter(result_col).select(*id_cols))
        # Include the id in the join key to avoid skew from large groups of duplicates.
        canonical_docs = evaluated.groupBy(result_col).agg(
            F.min("doc_id").alias("doc_id")
        )
        duplicates = evaluated.dropna(subset="doc_id").join(
            canonical_docs, canonical_docs.columns, "left_anti"
        )
        return materialize(duplicates.select(*id_cols))

    return FilterFailures(
        evaluated.select(*id_cols), run_concurrently(get_failing_rows, filters)
    )


def get_passing_rows(failures: FilterFailures, filters: Iterable[str]) -> DataFrame:
    """Return the rows that pass all of the named filters."""
    df = failures.rows
    for name in filters:
        df = df.join(failures.failing[name], "row_id", "left_anti")
    return df


def audit_filter_orders(failures: FilterFailures, **labelled: DataFrame) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, with the ``filter`` applied.

    Row counts are per part: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing,
    but removed earlier), ``unique_fails`` (failing no other filter) and ``shapley`` (the filter's
    removals summed over all orders). Each ``labelled`` table of ``doc_id`` adds ``<name>_lost``,
    the number of removed rows it lists at least once. Zero counts are included, null is a valid
    part, and empty input yields no rows.
    """
    names = list(failures.failing)
    bits = [1 << i for i in range(len(names))]
    num_partitions = shuffle_partitions(failures.rows.sparkSession)
    prefix, bit = F.col("prefix"), F.col("bit")

    def with_prefixes(df: DataFrame) -> DataFrame:
        all_prefixes = F.explode(F.lit(list(range(1 << len(names)))))
        return df.repartition(num_partitions, "row_id").withColumn(
            "prefix", all_prefixes
        )

    def with_next_filters(df: DataFrame) -> DataFrame:
        return df.withColumn("bit", F.explode(F.lit(bits))).filter(
            prefix.bitwiseAND(bit) == 0
        )

    failing_rows = union_all(
        ids.withColumn("bit", F.lit(filter_bit))
        for filter_bit, ids in zip(bits, failures.failing.values())
    )
    failure_bits = failing_rows.selectExpr("row_id", "bit AS failed").repartition(
        num_partitions, "row_id"
    )

    def get_remaining_rows(df: DataFrame) -> DataFrame:
        return _join_failures(with_prefixes(df), failure_bits, prefix, "left_anti")

    def get_removed_rows(df: DataFrame) -> DataFrame:
        return _join_failures(
            with_next_filters(get_remaining_rows(df)), failure_bits, bit, "left_semi"
        )

    pending_failures = with_prefixes(failing_rows).filter(prefix.bitwiseAND(bit) == 0)
    relations = {
        "entering": with_next_filters(get_remaining_rows(failures.rows)),
        "removed": get_removed_rows(failures.rows),
        "redundant": _join_failures(
            pending_failures, failure_bits, prefix, "left_semi"
        ),
        **{
            f"{label}_lost": get_removed_rows(
                failures.rows.join(ids, "doc_id", "left_semi")
            )
            for label, ids in labelled.items()
        },
    }
    tagged = union_all(
        df.select("part", prefix, bit, F.lit(i).alias("relation"))
        for i, df in enumerate(relations.values())
    )
    count_exprs = (
        F.count_if(F.col("relation") == i).alias(name)
        for i, name in enumerate(relations)
    )
    counts = tagged.groupBy("part", prefix, bit).agg(*count_exprs)
    filter_window = Window.partitionBy("part", "filter")
    removed_at_last_step = F.when(F.col("step") == len(names), F.col("removed"))
    return _expand_counts_to_steps(counts, names, list(relations)).select(
        "part",
        "filter_order",
        "step",
        "filter",
        (F.col("entering") - F.col("removed")).alias("kept"),
        "removed",
        "redundant",
        F.max(removed_at_last_step).over(filter_window).alias("unique_fails"),
        *(f"{label}_lost" for label in labelled),
        F.sum("removed").over(filter_window).alias("shapley"),
    )


def _join_failures(
    df: DataFrame, failure_bits: DataFrame, filter_mask: Column, how: str
) -> DataFrame:
    """Hash join rows to their failures in ``filter_mask``, with no extra shuffle or sort."""
    in_mask = filter_mask.bitwiseAND(F.col("failed")) != 0
    build_side = failure_bits.withColumnRenamed("row_id", "failed_id").hint(
        "shuffle_hash"
    )
    return df.join(build_side, (F.col("row_id") == F.col("failed_id")) & in_mask, how)


def _expand_counts_to_steps(
    counts: DataFrame, names: list[str], measures: list[str]
) -> DataFrame:
    """Look up the counts for each step of each order by prefix and filter, defaulting to zero."""
    steps = [
        {
            "filter_order": [names[i] for i in order],
            "step": step_index + 1,
            "filter": names[order[step_index]],
            "key": {
                "prefix": sum(1 << i for i in order[:step_index]),
                "bit": 1 << order[step_index],
            },
        }
        for order in permutations(range(len(names)))
        for step_index in range(len(names))
    ]
    schema = "filter_order: array<string>, step: int, filter: string"
    schema = f"array<struct<{schema}, key: struct<prefix: int, bit: int>>>"
    entries = F.collect_list(F.struct(F.struct("prefix", "bit"), F.struct(*measures)))
    return (
        counts.groupBy("part")
        .agg(F.map_from_entries(entries).alias("counts"))
        .select("*", F.inline(F.from_json(F.lit(json.dumps(steps)), schema)))
        .withColumn("found", F.try_element_at("counts", "key"))
        .withColumns({name: F.zeroifnull(F.col("found")[name]) for name in measures})
    )
