"""Frequent phrase mining with the SON partitioning algorithm.

See Savasere, Omiecinski and Navathe, "An efficient algorithm for mining association rules in large
databases", 1995. Documents are hash-partitioned into shards, and each shard is fully mined at a
proportional support threshold. A frequent phrase meets that threshold in at least one shard, so
the union of local results has no false negatives. A second pass counts these candidates in every
shard.

A support of 30 cannot be divided across thousands of shards: every phrase would be a candidate.
The shard count therefore stays small regardless of corpus size, and each shard is parallelised
over buckets of phrases. No text, count or candidate is ever collected or broadcast.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workhorizon.execution import materialize, run_concurrently, ensure_parallelism
from workhorizon.functions.columns import as_column
from workhorizon.llm import batches, phrase_windows
from workhorizon.operators.joins import join_lookup

NUM_SHARDS = 3
# Bytes of a shard's text per bucket. A task needs about 30x this much memory to mine it.
BUCKET_BYTES = 4 << 20
SAMPLED_SHARE = 0.01

_RUN_BYTES = 4 << 20
_BUCKET_KEYS = ["group", "bucket", "shard"]
_BLOCKS_SCHEMA = "group string, shard int, support bigint, bucket int, block binary"


def find_frequent_phrases(
    docs: DataFrame,
    group: Column | str,
    min_count: int,
    max_words: int,
    num_shards: int = NUM_SHARDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``group``, ``phrase`` and exact ``count`` for phrases that reach ``min_count``.

    A phrase is 1 to ``max_words`` consecutive words, joined by spaces, with A-Z lowercased. Words
    are delimited by spaces and tabs, and no phrase crosses a line break or any of ``.,;:!?``.
    Overlapping occurrences count. The empty phrase occurs at every word, so its count is the
    group's word count.

    Groups, such as languages, are cast to strings and mined separately; null is a valid group.
    Null and empty texts have no words, duplicate rows are each counted, and empty input yields no
    rows. No other column is read. ``num_shards`` and ``bucket_bytes`` affect cost but not results.
    """
    if min(min_count, max_words, num_shards) < 1:
        raise ValueError("min_count, max_words and shards must be at least 1")
    sharded_docs = docs.filter(F.col("text") != "").select(
        as_column(group).cast("string").alias("group"),
        F.pmod(F.xxhash64("text"), F.lit(num_shards)).cast("int").alias("shard"),
        "text",
    )
    jobs = [
        lambda: materialize(
            _plan_shards(sharded_docs, min_count, num_shards, bucket_bytes)
        ),
        lambda: _find_hot_prefixes(sharded_docs, max_words, num_shards * bucket_bytes),
    ]
    plans, hot_prefixes = run_concurrently(lambda job: job(), jobs).values()
    split_batches = partial(
        _split_into_blocks, max_words=max_words, common=hot_prefixes
    )
    # Both passes group the blocks by the same keys, so they reuse a single shuffle.
    blocks = ensure_parallelism(
        join_lookup(sharded_docs, plans, ["group", "shard"], "inner")
    ).mapInArrow(split_batches, _BLOCKS_SCHEMA)
    counts = count_candidates(blocks, local_candidates(blocks), num_shards)
    return counts.filter(F.col("count") >= min_count)


def local_candidates(blocks: DataFrame) -> DataFrame:
    """Return the distinct phrases that reach their shard's ``support`` (first pass)."""

    def mine_bucket(bucket: pa.Table) -> pa.Table:
        support = bucket["support"][0].as_py()
        phrases, _ = phrase_windows.count_prefixes(
            bucket["block"], lambda _, n: n >= support
        )
        return _prepend_key_columns(
            bucket, ["group", "bucket"], phrase=phrases.cast(pa.binary())
        )

    candidates = blocks.groupBy(*_BUCKET_KEYS).applyInArrow(
        mine_bucket, "group string, bucket int, phrase binary"
    )
    return candidates.distinct()


def count_candidates(
    blocks: DataFrame, candidates: DataFrame, num_shards: int
) -> DataFrame:
    """Sum each candidate's counts across all shards (second pass)."""

    def count_bucket(bucket: pa.Table, bucket_candidates: pa.Table) -> pa.Table:
        phrases = bucket_candidates["phrase"].combine_chunks()
        counts = np.zeros(0, np.int64)
        if not (len(bucket) and len(bucket_candidates)):
            return _prepend_key_columns(
                bucket_candidates, ["group"], phrase=phrases[:0], count=counts
            )

        def is_candidate(prefixes: pa.Array, _: np.ndarray) -> np.ndarray:
            return pc.is_in(prefixes, phrases.cast(prefixes.type)).to_numpy(
                zero_copy_only=False
            )

        matched, counts = phrase_windows.count_prefixes(bucket["block"], is_candidate)
        return _prepend_key_columns(
            bucket, ["group"], phrase=matched.cast(pa.binary()), count=counts
        )

    replicated_candidates = candidates.withColumn(
        "shard", F.explode(F.lit(list(range(num_shards))))
    )
    return (
        blocks.groupBy(*_BUCKET_KEYS)
        .cogroup(replicated_candidates.groupBy(*_BUCKET_KEYS))
        .applyInArrow(count_bucket, "group string, phrase binary, count bigint")
        .groupBy("group", F.col("phrase").cast("string").alias("phrase"))
        .agg(F.sum("count").alias("count"))
    )


def _plan_shards(
    sharded_docs: DataFrame, min_count: int, num_shards: int, bucket_bytes: int
) -> DataFrame:
    """Compute ``support`` per shard, scaled by its share of the text, and ``buckets`` per group."""
    sizes = sharded_docs.groupBy("group", "shard").agg(
        F.sum(F.octet_length("text")).alias("own")
    )
    return sizes.withColumn(
        "total", F.sum("own").over(Window.partitionBy("group"))
    ).selectExpr(
        "group",
        "shard",
        f"({min_count}BD * own + total - 1) DIV total AS support",
        f"int(ceil(total / {num_shards * bucket_bytes})) AS buckets",
    )


def _find_hot_prefixes(
    sharded_docs: DataFrame, max_words: int, bytes_per_bucket: int
) -> Broadcast:
    """Broadcast the sorted hashes of prefixes estimated by sampling to fill a tenth of a bucket.

    A word takes about six bytes and at least two, so each prefix length has roughly ten hot
    prefixes per bucket, and at most thirty.
    """

    def count_prefix_hashes(
        tables: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (table["text"] for table in tables):
            for rows in batches.iter_slices(texts):
                words = phrase_windows.split_clauses(texts[rows])
                hashes = phrase_windows.hash_prefixes(words, max(max_words - 1, 1))
                hash_counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.record_batch(list(hash_counts), ["hash", "count"])

    sample = sharded_docs.select("text").sample(SAMPLED_SHARE, seed=0)
    counts = (
        sample.mapInArrow(count_prefix_hashes, "hash bigint, count bigint")
        .groupBy("hash")
        .sum("count")
    )
    hot_prefixes = counts.filter(
        F.col("sum(count)") > SAMPLED_SHARE * bytes_per_bucket / 60
    ).toArrow()
    hashes = hot_prefixes["hash"].combine_chunks().to_numpy().view(np.uint64)
    return sharded_docs.sparkSession.sparkContext.broadcast(np.sort(hashes))


def _split_into_blocks(
    tables: Iterator[pa.RecordBatch], max_words: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    plan_cols = ["group", "shard", "support", "buckets"]
    for table in tables:
        indexed = pa.table(table.select(plan_cols)).append_column(
            "row", [np.arange(len(table))]
        )
        shards = indexed.group_by(plan_cols, use_threads=False).aggregate(
            [("row", "list")]
        )
        for i in range(len(shards)):
            texts = table["text"].take(shards["row_list"][i].values)
            num_buckets = shards["buckets"][i].as_py()
            for rows in batches.iter_slices(texts, _RUN_BYTES):
                words = phrase_windows.split_clauses(texts[rows])
                bucket_ids, blocks = zip(
                    *phrase_windows.build_window_blocks(
                        words, max_words, common.value, num_buckets
                    )
                )
                columns = {
                    "bucket": pa.array(bucket_ids, pa.int32()),
                    "block": pa.array(blocks),
                }
                yield from _prepend_key_columns(
                    shards.slice(i), plan_cols[:3], **columns
                ).to_batches()


def _prepend_key_columns(
    source: pa.Table, keys: list[str], **columns: pa.Array | np.ndarray
) -> pa.Table:
    """Build a table of ``columns``, prefixing each row with the keys of ``source``'s first row."""
    num_rows = len(next(iter(columns.values())))
    repeated_keys = source.select(keys).take(np.zeros(num_rows, np.int32))
    return pa.table({**dict(zip(keys, repeated_keys.columns)), **columns})
