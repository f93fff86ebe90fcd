"""Approximate text similarity join on trigram sets, using MinHash LSH banding.

A pair with Jaccard similarity s becomes a candidate with probability 1 - (1 - s^7)^56: over 99% at
0.7, and about 1% at 0.3. The exact similarity is then computed for every candidate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workhorizon.execution import materialize, ensure_parallelism
from workhorizon.functions.text import spell_ampersands
from workhorizon.operators.blocking import MAX_BUCKET_SIZE, candidate_pairs
from workhorizon.operators.joins import with_group_aggregates

BANDS = 56
HASHES_PER_BAND = 7
MIN_SIMILARITY = 0.7


def similar_pairs(
    texts_df: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return pairs from :func:`distinct_texts` with a Jaccard ``similarity`` of at least 0.7.

    Matching is case-insensitive and treats ``&`` as ``and``. Texts too short to contain a trigram
    never match.
    """
    candidates_df = trigram_candidates(texts_df, max_bucket_size)
    intersection_size = F.size(F.array_intersect("left_trigrams", "right_trigrams"))
    similarity = intersection_size / (
        F.size("left_trigrams") + F.size("right_trigrams") - intersection_size
    )
    scored_df = candidates_df.select(
        "left_text", "right_text", similarity.alias("similarity")
    )
    return scored_df.filter(F.col("similarity") >= MIN_SIMILARITY)


def trigram_candidates(
    texts_df: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return candidate pairs with the hashed ``trigrams`` of both sides."""
    normalized_text = spell_ampersands(F.lower("text"))
    # Consume one code point at a time and use a lookahead to capture overlapping trigrams.
    trigrams = F.regexp_extract_all(normalized_text, F.lit("(?s)(?=(...))."), 1)
    signatures_df = materialize(
        ensure_parallelism(texts_df.filter(F.length(normalized_text) >= 3), "id")
        .withColumn(
            "trigrams",
            F.array_distinct(
                F.transform(trigrams, lambda trigram: F.xxhash64(trigram))
            ),
        )
        .withColumn(
            "buckets", F.arrow_udf(_minhash_band_buckets, "array<bigint>")("trigrams")
        )
    )

    def block_by_band(df: DataFrame) -> DataFrame:
        return df.select(
            "id", "is_left", "is_right", F.explode("buckets").alias("bucket")
        )

    def block_by_rare_trigrams(oversized_df: DataFrame) -> DataFrame:
        members_df = signatures_df.join(
            oversized_df.select("id").distinct(), "id", "left_semi"
        )
        return oversized_df.select("bucket", "id").join(
            _prefix_filter_tokens(members_df), "id"
        )

    return candidate_pairs(
        signatures_df,
        block_by_band,
        block_by_rare_trigrams,
        ["text", "trigrams"],
        crowd=max_bucket_size,
    )


def _prefix_filter_tokens(texts_df: DataFrame) -> DataFrame:
    """Build prefix filter tokens from each text's rarest trigrams. Similar texts always share one.

    With trigrams sorted rarest first, the first one a similar pair shares is within the first 30%
    of the larger set and the first 18% of the smaller. Requiring both prunes pairs that only share
    boilerplate. See Xiao et al., "Efficient similarity joins for near duplicate detection", 2008.
    """
    trigrams_df = texts_df.selectExpr(
        "id",
        "is_left",
        "is_right",
        "size(trigrams) AS size",
        "explode(trigrams) AS trigram",
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("id").orderBy("uses", "trigram")
    )

    def is_in_prefix(min_overlap: float) -> Column:
        return F.col("size") - F.col("place") + 1 >= F.col("size") * (
            min_overlap - 1e-9
        )

    in_short_prefix = is_in_prefix(2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY))
    left_is_smaller = F.col("left_is_smaller")
    return (
        with_group_aggregates(trigrams_df, ["trigram"], uses=F.count("*"))
        .withColumn("place", rarity_rank)
        .filter(is_in_prefix(MIN_SIMILARITY))
        .withColumn("left_is_smaller", F.explode(F.lit([True, False])))
        .select(
            "id",
            (F.col("is_left") & (in_short_prefix | ~left_is_smaller)).alias("is_left"),
            (F.col("is_right") & (in_short_prefix | left_is_smaller)).alias("is_right"),
            F.struct("trigram", left_is_smaller).alias("token"),
        )
    )


def _minhash_band_buckets(sets: pa.Array) -> pa.Array:
    """Combine each band's MinHash values into a bucket ID. Each list of hashes must be non-empty."""
    hashes = sets.flatten().to_numpy().view(np.uint64)
    sizes = sets.value_lengths().to_numpy()
    start_offsets = np.cumsum(sizes) - sizes
    shape = (BANDS, HASHES_PER_BAND)
    multipliers_by_band = np.random.default_rng(0).integers(
        0, 2**64, shape, np.uint64
    ) | np.uint64(1)
    buckets = np.zeros((len(sets), BANDS), np.uint64)
    for band, multipliers in enumerate(multipliers_by_band):
        for multiplier in multipliers:
            buckets[:, band] += np.minimum.reduceat(hashes * multiplier, start_offsets)
    bucket_offsets = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
    return pa.ListArray.from_arrays(bucket_offsets, buckets.view(np.int64).ravel())
