"""Detect near-duplicate documents using SimHash fingerprints and Golay-code blocking keys.

Fingerprints are deduplicated first, so a group of exact duplicates costs the same as one document.
They are then self-joined on blocking keys with no false negatives, verified by Hamming distance,
and grouped into connected components. These steps shuffle only fingerprints and ids.
"""

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.llm import golay
from workhorizon.llm.batches import text_udf
from workhorizon.llm.columns import unwrap_rows, wrap_rows
from workhorizon.llm.membership import split_by_bloom_filter
from workhorizon.operators.components import connected_components
from workhorizon.operators.joins import join_computed_lookup, join_lookup
from workhorizon.operators.reshape import union_all

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Buckets with more fingerprints than this are split further before the self-join.
BUCKET_LIMIT = 128


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties give 0. Text
    is split on ASCII whitespace, with A-Z lowercased. Text with fewer than ``shingle_words`` words
    forms a single shingle. Null or blank text has fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, BITS
        )
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return text_udf(hash_batch, "bigint")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts are linked like any other. Rows
    with a null id are linked too, but never supply the component id. Duplicate rows are preserved,
    and empty input gives empty output. Only ``doc_id`` and ``text`` are read.
    """
    fingerprints = docs.select(
        "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Only documents that have
    near-duplicates have their text shuffled, apart from rare Bloom filter false positives.
    """
    row_key = F.concat_ws(":", "doc_id", F.xxhash64("text"))
    fingerprint_col = simhash_fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", fingerprint_col, row_key.alias("identity"))
    )
    groups = group_fingerprints(fingerprints, max_distance)
    min_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "identity"))
    representatives = groups.groupBy("component").agg(
        min_row["identity"].alias("identity")
    )
    retained_keys = materialize(representatives.select("identity"))
    # Exact duplicates of a retained row share its key, so exceptAll leaves that key in this set.
    duplicate_keys = materialize(
        fingerprints.select("identity").exceptAll(retained_keys).distinct()
    )
    unique_rows, candidates = split_by_bloom_filter(
        wrap_rows(docs, identity=row_key), duplicate_keys, ["identity"]
    )
    row_num = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduplicated = candidates.withColumn("copy", row_num).filter("copy = 1")
    return unwrap_rows(
        union_all(
            [unique_rows, deduplicated.join(retained_keys, "identity", "left_semi")]
        )
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` and ``component`` to materialized ids and fingerprints.

    ``component`` identifies each group by the fingerprint of one of its members.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_near_duplicate_pairs(nodes.select("fingerprint"), max_distance)
    )
    members = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    component_ids = (
        nodes.join(components.toDF("fingerprint", "component"), "fingerprint")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    component_lookup = join_computed_lookup(
        members, component_ids, ["component"]
    ).select(
        "fingerprint",
        F.coalesce("component_id", "first_id").alias("component_id"),
        "component",
    )
    return join_lookup(fingerprints, materialize(component_lookup), ["fingerprint"])


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return all fingerprint pairs ``a`` < ``b`` within Hamming distance ``max_distance`` (0 to 5).

    The input must be materialized and distinct. Fingerprints in an oversized bucket share a
    segment, identified by ``crowd``. Within that group they are rebucketed on their remaining bits
    (``rest``) until no bucket is oversized or too few bits remain to split. ``bucket_limit``
    therefore affects only performance, not the result.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be between 0 and 5")
    pending = fingerprints.selectExpr("*", "0L AS crowd", "fingerprint AS rest")
    width = BITS
    a, b, final_buckets = F.col("a"), F.col("b"), []
    while not final_buckets or not pending.isEmpty():
        segments = F.inline(split_ring_segments(F.col("rest"), width, max_distance))
        group_key = F.xxhash64("crowd", "place", "segment").alias("crowd")
        blocking_keys = (
            pending.select("fingerprint", "crowd", segments)
            .select(
                "fingerprint", "rest", group_key, F.explode("indices").alias("index")
            )
            .select(
                "fingerprint",
                "rest",
                "crowd",
                F.xxhash64("crowd", "index").alias("key"),
            )
        )
        bucket_sizes = materialize(
            blocking_keys.groupBy("key").count().filter("count > 1")
        )
        candidates = materialize(
            join_lookup(blocking_keys, bucket_sizes, ["key"], "inner")
        )
        is_oversized = (F.col("count") > bucket_limit) & F.lit(width > max_distance)
        final_buckets.append(
            candidates.filter(~is_oversized).select("key", "fingerprint")
        )
        pending = candidates.filter(is_oversized).select(*pending.columns).distinct()
        width -= width // (max_distance + 1)
    buckets = union_all(final_buckets)
    pairs = buckets.toDF("key", "a").join(buckets.toDF("key", "b"), "key").select(a, b)
    return pairs.filter(
        (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)
    ).distinct()


def split_ring_segments(bits: Column, width: int, max_distance: int) -> Column:
    """Split a circular bit string into ``max_distance + 1`` segments.

    Returns one struct per segment with its position (``place``), its bits (``segment``), the Golay
    codeword ``indices`` and the remaining bits (``rest``).

    With fewer bit errors than segments, some segment has no errors while the next two have at most
    two in total (the cycle lemma). So at some position, two values within ``max_distance`` share
    both the exact segment and the index of a codeword near the 23 bits that follow it.
    """
    n_segments = max_distance + 1
    bounds = [width * position // n_segments for position in range(n_segments + 3)]

    def extract_bits(start: int, length: int) -> Column:
        if not length:
            return F.lit(0).cast("bigint")
        shift = start % width
        rotated = F.shiftrightunsigned(bits, shift).bitwiseOR(
            F.shiftleft(bits, -shift % width)
        )
        return F.shiftrightunsigned(F.shiftleft(rotated, BITS - length), BITS - length)

    def build_segment(position: int, start: int, end: int) -> Column:
        golay_word = extract_bits(
            end, min(golay.WORD_BITS, bounds[position + 3] - end, width)
        )
        return F.struct(
            F.lit(position).alias("place"),
            extract_bits(start, end - start).alias("segment"),
            golay.codeword_indices(golay_word).alias("indices"),
            extract_bits(end, width - end + start).alias("rest"),
        )

    return F.array(
        *(
            build_segment(position, *span)
            for position, span in enumerate(pairwise(bounds[: n_segments + 1]))
        )
    )
