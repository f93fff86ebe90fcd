"""Range partitioning of large groups into slices that tasks can sort independently.

Slice bounds are computed once from a sample of the sort keys. The rows in each slice are then
counted using only the keys, without shuffling the rows. Only the sample and the counts are
collected to the driver, and both are proportional in size to the number of tasks.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import (
    collect_as_array_literal,
    materialize,
    reads_alike,
    shuffle_partitions,
)
from workhorizon.functions.columns import as_column

SAMPLES_PER_TASK = 64
MAX_SAMPLE_SIZE = 1_000_000
# The first rows of a partition are always sampled, and later rows with decreasing probability.
# This works for any partition size, so the table does not need to be counted first.
_FULLY_SAMPLED_ROWS = 32
_MIN_SAMPLES_PER_SLICE = 8


class SortKey(NamedTuple):
    """A sort expression and its direction. Nulls always sort last."""

    value: Column
    descends: bool = False
    is_float: bool = False

    @classmethod
    def of(cls, table: DataFrame, sort_spec: str) -> "SortKey":
        """Parse a column name, where a leading ``-`` means descending. NaN is treated as null."""
        name = sort_spec.removeprefix("-")
        is_float = table.schema[name].dataType.typeName() == "double"
        value = F.nanvl(as_column(name), F.lit(None)) if is_float else as_column(name)
        return cls(value, name != sort_spec, is_float)

    def ordering(self) -> Column:
        return (
            self.value.desc_nulls_last()
            if self.descends
            else self.value.asc_nulls_last()
        )


class _KeySample(NamedTuple):
    """A sorted, weighted sample of ``keys``.

    For each key, ``weights`` holds the estimated number of rows it represents, and ``shared`` the
    number of leading fields it has in common with the previous key.
    """

    keys: pa.Table
    weights: np.ndarray
    shared: np.ndarray


class _SliceBound(NamedTuple):
    """A slice boundary defined by the first ``depth`` fields of the sampled key at index ``place``.

    Rows equal on those fields belong to the slice after the boundary if ``inclusive`` is true.
    """

    place: int
    depth: int
    inclusive: bool = True


def slice_large_groups(
    table: DataFrame, keys: Sequence[str], order: Sequence[SortKey]
) -> DataFrame | None:
    """Repartition, splitting groups larger than one task's share. Return None if there are none.

    Adds ``_task``, ``_slice`` and, for split groups, the struct ``_counted``: the row counts of the
    slice (``rows``), the group's preceding slices (``before``) and the whole group (``total``).

    The table is scanned up to three times, so slice assignment must be deterministic. Where
    possible, bounds avoid splitting ties or falling exactly on computed float values. Only a
    shuffled table with too many tied rows for one task has to be materialized.
    """
    spark = table.sparkSession
    num_tasks = shuffle_partitions(table.sparkSession)
    fields = [
        *(SortKey(as_column(key)) for key in keys),
        *order,
        SortKey(F.col("_row")),
    ]
    indexed_df = table.withColumn("_row", F.monotonically_increasing_id())
    sample = _sample_keys(
        indexed_df, fields, min(SAMPLES_PER_TASK * num_tasks, MAX_SAMPLE_SIZE)
    )
    safe_depth = next(
        (n for n, field in enumerate(fields, 1) if field.is_float), len(fields) - 1
    )
    bounds = list(_choose_bounds(sample, len(keys), safe_depth, num_tasks))
    if not bounds:
        return None
    max_depth = max(bound.depth for bound in bounds)
    if max_depth > safe_depth and not reads_alike(table):
        return slice_large_groups(materialize(table), keys, order)
    bounds_array = collect_as_array_literal(
        spark, _bound_values(sample, bounds, fields[:max_depth])
    )
    sliced_df = _with_slice(
        indexed_df, fields[:max_depth], bounds_array, len(bounds)
    ).drop("_row")
    slice_counts = F.get(
        collect_as_array_literal(spark, _count_slices(sliced_df, bounds)), "_slice"
    )
    group_hash = F.hash(F.lit(0), *map(as_column, keys))
    task_id = F.pmod(
        F.when(slice_counts["rows"].isNull(), group_hash).otherwise(F.col("_slice")),
        num_tasks,
    )
    repartitioned_df = sliced_df.withColumn("_task", task_id).repartitionById(
        num_tasks, "_task"
    )
    return repartitioned_df.withColumn("_counted", slice_counts)


def _sample_keys(
    rows: DataFrame, fields: Sequence[SortKey], max_samples: int
) -> _KeySample:
    key_cols = [f"key_{index}" for index in range(len(fields))]
    draw = F.shiftrightunsigned(F.xxhash64("_row"), 11) / 2.0**53
    probability = F.least(_FULLY_SAMPLED_ROWS / (F.col("_row") % 2**33 + 1), F.lit(1.0))
    sampled = (
        rows.select(*(field.value for field in fields), draw, probability)
        .toDF(*key_cols, "draw", "chance")
        .where("draw < chance")
        .orderBy("draw")
        .limit(max_samples)
        .orderBy(
            *(
                key._replace(value=F.col(name)).ordering()
                for key, name in zip(fields, key_cols)
            )
        )
        .withColumn("digests", F.array(*map(F.xxhash64, key_cols)))
        .toArrow()
    )
    draw_cutoff = sampled["draw"].to_numpy().max() if len(sampled) == max_samples else 1
    key_hashes = (
        sampled["digests"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(key_cols))
    )
    common_prefix_lengths = np.append(
        0, (key_hashes[1:] != key_hashes[:-1]).argmax(axis=1)
    )
    weights = 1 / np.minimum(sampled["chance"].to_numpy(), draw_cutoff)
    return _KeySample(sampled.select(key_cols), weights, common_prefix_lengths)


def _choose_bounds(
    sample: _KeySample, key_count: int, safe_depth: int, num_tasks: int
) -> Iterator[_SliceBound]:
    """Yield the start bound, interior split points and end bound of each large group."""
    row_offsets = np.append(0, np.cumsum(sample.weights))
    group_starts = np.flatnonzero(sample.shared[1:] < key_count) + 1
    for start, end in pairwise([0, *group_starts, len(sample.weights)]):
        group_size = row_offsets[end] - row_offsets[start]
        target_slices = math.ceil(num_tasks * group_size / max(row_offsets[-1], 1))
        num_slices = min(target_slices, (end - start) // _MIN_SAMPLES_PER_SLICE)
        if num_slices < 2:
            continue
        candidates = np.arange(start + 1, end)
        positions = (
            (row_offsets[candidates] - row_offsets[start]) / group_size * num_slices
        )
        nearest_splits = np.rint(positions)
        ranking = np.lexsort(
            (
                abs(positions - nearest_splits),
                sample.shared[candidates] >= safe_depth,
                nearest_splits,
            )
        )
        splits, best_indices = np.unique(nearest_splits[ranking], return_index=True)
        yield _SliceBound(start, key_count)
        for sample_index in candidates[
            ranking[best_indices[(0 < splits) & (splits < num_slices)]]
        ]:
            yield _SliceBound(sample_index, sample.shared[sample_index] + 1)
        yield _SliceBound(start, key_count, inclusive=False)


def _bound_values(
    sample: _KeySample, bounds: Sequence[_SliceBound], fields: Sequence[SortKey]
) -> pa.Table:
    """Return the bounds as an Arrow table.

    A bound whose last field is a float is placed at an irrational fraction of the interval between
    adjacent sampled values, so it is unlikely to equal a value in the data.
    """
    indices, depths, inclusive = map(np.array, zip(*bounds))
    columns = {"depth": depths, "inclusive": inclusive}
    for depth, (field, name) in enumerate(zip(fields, sample.keys.column_names), 1):
        values = sample.keys[name].take(indices)
        if field.is_float:
            current = values.to_numpy()
            previous = sample.keys[name].to_numpy()[indices - 1]
            adjust_mask = (
                (depths == depth) & np.isfinite(current) & np.isfinite(previous)
            )
            adjusted = current.copy()
            adjusted[adjust_mask] = previous[adjust_mask] / math.e + current[
                adjust_mask
            ] * (1 - 1 / math.e)
            values = pa.array(adjusted, from_pandas=True)
        columns[name] = values
    return pa.table(columns)


def _with_slice(
    rows: DataFrame, fields: Sequence[SortKey], bounds: Column, count: int
) -> DataFrame:
    """Add ``_slice``, the number of bounds that precede each row, using binary search."""
    bound = F.col("_bound")
    is_past_bound = F.when(bound.isNull(), False)
    for depth, (value, descending, _) in enumerate(fields):
        bound_value = bound[f"key_{depth}"]
        sorts_after = F.coalesce(
            value < bound_value if descending else value > bound_value, value.isNull()
        )
        is_past_bound = is_past_bound.when(bound["depth"] == depth, bound["inclusive"])
        is_past_bound = is_past_bound.when(~value.eqNullSafe(bound_value), sorts_after)
    is_past_bound = is_past_bound.otherwise(bound["inclusive"]).cast("int")
    rows = rows.withColumn("_slice", F.lit(0))
    for step in (1 << power for power in reversed(range(count.bit_length()))):
        rows = rows.withColumn("_bound", F.get(bounds, F.col("_slice") + (step - 1)))
        rows = rows.withColumn("_slice", F.col("_slice") + step * is_past_bound)
    return rows.drop("_bound")


def _count_slices(sliced: DataFrame, bounds: Sequence[_SliceBound]) -> pa.Table:
    """Return one row of counts per slice. Counts are null for slices that hold unsplit groups."""
    slice_sizes = dict(sliced.groupBy("_slice").count().collect())
    slice_counts, group_slices = [{}], []
    for slice_id, bound in enumerate(bounds, 1):
        row_offset = (
            group_slices[-1]["before"] + group_slices[-1]["rows"] if group_slices else 0
        )
        if bound.inclusive:
            group_slices.append(
                {"rows": slice_sizes.get(slice_id, 0), "before": row_offset}
            )
        else:
            slice_counts += [
                *({**counts, "total": row_offset} for counts in group_slices),
                {},
            ]
            group_slices = []
    schema = pa.schema(dict.fromkeys(["rows", "before", "total"], pa.int64()))
    return pa.Table.from_pylist(slice_counts, schema)
