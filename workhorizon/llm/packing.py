"""Pack document chunks into as few fixed-length training sequences as possible.

Chunks are sorted by length and assigned round-robin to shards of bounded size, so each shard has
the corpus's length distribution. Shards are packed independently using only the lengths, with an
overhead of less than one sequence per shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.llm.bin_search import (
    MAX_STALLED_ROUNDS,
    best_fit_decreasing,
    improve_by_swaps,
)
from workhorizon.llm.columns import unwrap_rows, wrap_rows
from workhorizon.operators.ranking import number_rows

SEQUENCE_TOKENS = 4096
CHUNKS_PER_SHARD = 20_000


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = CHUNKS_PER_SHARD,
    max_stalled_rounds: int = MAX_STALLED_ROUNDS,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence.

    Rows in a sequence are contiguous from offset 0, and their total ``length`` is at most
    ``capacity``. Rows are never split. Duplicate rows and rows of equal length each get their own
    position. A length that is null or outside 1 to ``capacity`` gets a null sequence and offset.
    Other columns pass through, and empty input gives empty output. Assignments are independent of
    partitioning. A shard's search stops after ``max_stalled_rounds`` consecutive rounds that do
    not reduce the sequence count.
    """
    # Materialize so that row IDs stay stable if a downstream task is retried.
    rows = wrap_rows(chunks, number=F.monotonically_increasing_id())
    rows = materialize(rows.withColumn("digest", F.xxhash64(F.to_json("row"))))
    lengths = rows.select(
        "number", "digest", F.col("row.length").cast("bigint").alias("length")
    )
    lengths = lengths.filter(F.col("length").between(1, capacity))
    shard_count = max(math.ceil(lengths.count() / shard_pieces), 1)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        bin_ids, offsets = _assign_bins(
            shard["length"].to_numpy(), capacity, max_stalled_rounds
        )
        sequence_ids = bin_ids * shard_count + key[0].as_py()
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        number_rows(lengths, [], ["length", "digest"], "turn")
        .withColumn("shard", F.col("turn") % shard_count)
        .groupBy("shard")
        .applyInArrow(
            lambda key, shard: pack_shard(key, shard.sort_by("turn")),
            "number bigint, sequence_id bigint, offset bigint",
        )
    )
    packed_chunks = rows.join(assignments, "number", "left")
    return unwrap_rows(
        packed_chunks, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and chunk start ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        packed_chunks.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _assign_bins(
    lengths: np.ndarray, capacity: int, max_stalled_rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bin index and its offset within that bin."""
    bins = improve_by_swaps(
        best_fit_decreasing(lengths.tolist(), capacity), capacity, max_stalled_rounds
    )
    counts = np.array([len(bin_lengths) for bin_lengths in bins])
    packed_lengths = np.concatenate(bins)
    global_offsets = np.cumsum(packed_lengths) - packed_lengths
    offsets = global_offsets - np.repeat(
        global_offsets[np.cumsum(counts) - counts], counts
    )
    slots = np.empty(len(packed_lengths), np.int64)
    slots[np.argsort(lengths, kind="stable")] = np.argsort(
        packed_lengths, kind="stable"
    )
    return np.repeat(np.arange(len(bins)), counts)[slots], offsets[slots]
