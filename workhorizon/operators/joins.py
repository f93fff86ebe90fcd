"""Null-safe equi-joins that handle data skew by spreading hot keys across tasks."""

import math
from collections.abc import Sequence
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import (
    fits_broadcast,
    materialize,
    materialize_if_needed,
    shuffle_partitions,
)
from workhorizon.functions.columns import as_column, quoted, row_hash
from workhorizon.operators.sketches import (
    HeavyHitters,
    heavy_hitters,
    sample_frequent_values,
)

SKEW_SAMPLE_FRACTION = 0.01

_SALTED_KEY = ["_digest", "_salt", "_key"]
_SALT_GRID_SCHEMA = pa.schema(
    {
        "_digest": pa.int64(),
        "_left_slices": pa.int32(),
        "_right_slices": pa.int32(),
        "_has_partners": pa.bool_(),
    }
)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping one copy of each join key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        as_column(key).eqNullSafe(as_column(alias))
        for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        coalesced_keys = {
            key: F.coalesce(quoted(key), quoted(alias))
            for key, alias in right_aliases.items()
        }
        joined_df = joined_df.withColumns(coalesced_keys)
    return joined_df.drop(*right_aliases.values())


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a materialized lookup, dropping unmatched lookup entries.

    A lookup within the broadcast threshold is broadcast to avoid a shuffle. Otherwise both sides
    are shuffled: rows with a hot key are salted, and its lookup entries are replicated per salt.
    """
    if fits_broadcast(lookup):
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    salted = _SaltedRows(materialize_if_needed(rows), keys)
    return null_safe_join(
        salted.rows, salted.entries(lookup), [*keys, "_salt"], how
    ).drop("_salt")


class ReusableLookupJoin(ExitStack):
    """Context manager for repeated :func:`join_lookup` joins on the same materialized rows.

    Hot keys are counted at most once, and the rows are shuffled once and cached until exit.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        super().__init__()
        self._rows = rows
        self._keys = keys
        self._salted = None

    def join(self, lookup: DataFrame, how: str = "left") -> DataFrame:
        if fits_broadcast(lookup):
            return null_safe_join(self._rows, F.broadcast(lookup), self._keys, how)
        if self._salted is None:
            self._salted = salted = _SaltedRows(self._rows, self._keys)
            num_partitions = shuffle_partitions(lookup.sparkSession)
            salted.rows = (
                self._keyed(salted.rows)
                .repartition(num_partitions, *_SALTED_KEY)
                .persist()
            )
            self.callback(salted.rows.unpersist)
            # Spark only knows a cached DataFrame's partitioning once the cache is populated.
            salted.rows.count()
        lookup_df = self._keyed(self._salted.entries(lookup)).drop(*self._keys)
        return self._salted.rows.join(lookup_df, _SALTED_KEY, how).drop(*_SALTED_KEY)

    def _keyed(self, side: DataFrame) -> DataFrame:
        """Add non-null join key columns so that the join can reuse the cached partitioning."""
        key_cols = {
            "_digest": row_hash(*self._keys),
            "_key": F.struct(*map(quoted, self._keys)),
        }
        return side.withColumns(key_cols)


class _SaltedRows:
    """Rows salted to spread each hot key across several partitions."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._hot = materialize(
            _salt_counts(rows.select(row_hash(*keys).alias("_digest")))
        )
        # Unlike a random salt, the input partition ID is stable across task retries.
        self.rows = self._salted(rows, F.spark_partition_id() % F.col("_salts"))

    def entries(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup entry for every salt of its key."""
        return self._salted(
            lookup, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )

    def _salted(self, side: DataFrame, salt: Column) -> DataFrame:
        hashed_df = side.withColumn("_digest", row_hash(*self._keys))
        joined_df = hashed_df.join(F.broadcast(self._hot), "_digest", "left")
        return (
            joined_df.fillna(1, "_salts")
            .withColumn("_salt", salt)
            .drop("_digest", "_salts")
        )


def _salt_counts(hashes_df: DataFrame) -> DataFrame:
    """Estimate the number of salts for each hot key from its frequency in a sample.

    Only keys larger than an average partition are returned, so there are fewer than partitions.
    """
    counts_df = (
        hashes_df.sample(SKEW_SAMPLE_FRACTION, seed=0).groupBy("_digest").count()
    )
    tasks_needed = (
        F.col("count") / F.col("total") * shuffle_partitions(hashes_df.sparkSession)
    )
    hot_keys_df = with_group_aggregates(counts_df, [], total=F.sum("count")).filter(
        tasks_needed > 1
    )
    return hot_keys_df.select("_digest", F.ceil(tasks_needed).alias("_salts"))


def join_computed_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize a computed lookup so that its size is known, then call :func:`join_lookup`."""
    return join_lookup(rows, materialize(lookup), keys, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, or global aggregates if ``keys`` is empty.

    Unlike a window function, this never moves a whole group into one task.
    """
    if not keys:
        return rows.withColumns(
            {name: rows.agg(expr).scalar() for name, expr in aggregates.items()}
        )
    grouped_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_computed_lookup(rows, grouped_df, keys)


def unmatched_lookup_entries(
    lookup: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return lookup entries with no matching row, i.e. those a full join adds to a left join."""
    return null_safe_join(lookup, rows.select(*keys).distinct(), keys, "left_anti")


def join_on_shared_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on all shared columns, adding ``in_left`` and ``in_right`` source flags.

    Adaptive query execution cannot split skewed keys in a full join. Instead, each side of a hot
    key is salted into slices, and every left/right pair of slices gets its own join key.
    """
    keys = [name for name in left.columns if name in right.columns]
    if not keys:
        raise ValueError("the tables share no column to join on")
    left, right = left.withColumn("in_left", F.lit(True)), right.withColumn(
        "in_right", F.lit(True)
    )
    return _salted_full_join(left, right, keys).fillna(False, ["in_left", "in_right"])


def _salted_full_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    sides = {
        side: materialize_if_needed(df).withColumn("_digest", row_hash(*keys))
        for side, df in (("left", left), ("right", right))
    }
    hot_keys_df = F.broadcast(_find_hot_keys(sides["left"], sides["right"]))
    joined_df = null_safe_join(
        _salt_and_replicate(sides["left"], hot_keys_df, "left", "right"),
        _salt_and_replicate(sides["right"], hot_keys_df, "right", "left"),
        ["_digest", "_left_slice", "_right_slice", *keys],
        "full",
    )
    # Drop rows that only look unmatched because of an empty slice; they match in other slices.
    is_matched = F.col("in_left").isNotNull() & F.col("in_right").isNotNull()
    key_has_matches = F.coalesce(
        "_left_has_partners", "_right_has_partners", F.lit(False)
    )
    return joined_df.filter(is_matched | ~key_has_matches).drop(
        "_digest",
        "_left_slice",
        "_right_slice",
        "_left_has_partners",
        "_right_has_partners",
    )


def _find_hot_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return a salt grid for each key that exceeds one task's share of input and output rows.

    There are fewer such keys than tasks, and their grids total about one cell per task.
    Exact row counts are computed only for candidate hot keys.
    """
    spark = left.sparkSession
    num_partitions = shuffle_partitions(left.sparkSession)
    combined_df = left.select("_digest", F.lit(True)).union(
        right.select("_digest", F.lit(False))
    )
    hashes_df = combined_df.toDF("key", "is_left")
    sketch = heavy_hitters(hashes_df, "key")
    key_counts = (
        _hot_key_candidate_rows(hashes_df, sketch, sketch.rows / num_partitions)
        .groupBy("key")
        .agg(F.count_if("is_left").alias("m"), F.count_if(~F.col("is_left")).alias("n"))
        .orderBy(F.expr("m + n + double(m) * n").desc(), "key")
        .limit(num_partitions)
        .collect()
    )
    total_cost = sketch.rows + sum(m * n for _, m, n in key_counts)
    grids = []
    for key, m, n in key_counts:
        if (tasks_needed := (m + n + m * n) / total_cost * num_partitions) > 1:
            # Equally sized slices on both sides minimize row replication.
            left_slices = math.ceil(
                min(math.sqrt(tasks_needed * (m + 1) / (n + 1)), tasks_needed)
            )
            grid = key, left_slices, math.ceil(tasks_needed / left_slices), m * n > 0
            grids.append(dict(zip(_SALT_GRID_SCHEMA.names, grid)))
    return spark.createDataFrame(pa.Table.from_pylist(grids, _SALT_GRID_SCHEMA))


def _hot_key_candidate_rows(
    hashes_df: DataFrame, sketch: HeavyHitters, share: float
) -> DataFrame:
    """Return the rows of every key whose input plus output row count could exceed ``share``.

    Join output grows quadratically with a key's row count. In a large table, a key can overload a
    task yet be too rare for the sketch to detect, so sampling is used as a fallback.
    """
    # Output peaks when a key's rows are split evenly between sides: n + (n / 2) ** 2 = share.
    max_safe_rows = 2 * (math.sqrt(share + 1) - 1)
    candidate_keys = pa.array(
        [key for key, n in sketch.estimates.items() if n > max_safe_rows], pa.int64()
    )
    sketch_keys_df = hashes_df.sparkSession.createDataFrame(
        pa.table({"key": candidate_keys})
    )
    if sketch.most_unlisted <= max_safe_rows:
        return hashes_df.join(F.broadcast(sketch_keys_df), "key", "left_semi")
    sampled_keys_df = sample_frequent_values(hashes_df, "key", max_safe_rows)
    return join_computed_lookup(
        hashes_df, sketch_keys_df.union(sampled_keys_df), ["key"], "left_semi"
    )


def _salt_and_replicate(
    rows: DataFrame, hot: DataFrame, own: str, other: str
) -> DataFrame:
    """Salt hot-key rows across this side's slices and replicate them for the other side's."""
    own_slices, other_slices = (
        F.coalesce(f"_{side}_slices", F.lit(1)) for side in (own, other)
    )
    # Sort first so that slice assignment is deterministic across task retries.
    return (
        rows.join(hot, "_digest", "left")
        .sortWithinPartitions(F.when(own_slices > 1, row_hash(*rows.columns)))
        .withColumn(
            f"_{own}_slice", F.pmod(F.hash(F.monotonically_increasing_id()), own_slices)
        )
        .select(
            *map(quoted, rows.columns),
            f"_{own}_slice",
            F.col("_has_partners").alias(f"_{own}_has_partners"),
            F.explode(F.sequence(F.lit(0), other_slices - 1)).alias(f"_{other}_slice"),
        )
    )
