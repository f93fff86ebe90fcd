"""Pre-filter documents with a Bloom filter so that a join shuffles only possible matches."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cap the filter at this many 64-bit words (16 MiB) so it can always be broadcast. This is ample
# for eight million keys; more keys only raise the false positive rate.
MAX_FILTER_WORDS = 1 << 21

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
# Group words into pages, since one row per word would take six times the space.
_WORDS_PER_PAGE = 64


def split_by_bloom_filter(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_words: int = MAX_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches against a materialized lookup."""
    key_hash = F.xxhash64(*keys)
    n_words = min(lookup.count() // _KEYS_PER_WORD + 1, max_words)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), n_words).cast("int")
    page = F.floor(word_index / _WORDS_PER_PAGE)
    slot = word_index % _WORDS_PER_PAGE
    shifts = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) for shift in shifts
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    dense_page_sql = f"transform(sequence(0, {_WORDS_PER_PAGE - 1}), slot -> coalesce(filled[slot], 0))"
    filter_pages = (
        lookup.groupBy(page.alias("_page"), slot.alias("slot"))
        .agg(F.bit_or(mask).alias("bits"))
        .groupBy("_page")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias("filled")
        )
        .selectExpr("_page", f"{dense_page_sql} AS _words")
    )
    joined = df.withColumn("_page", page).join(
        F.broadcast(filter_pages), "_page", "left"
    )
    is_absent = F.bitwise_not(F.zeroifnull(F.get("_words", slot))).bitwiseAND(mask) != 0

    def filter_rows(condition: Column) -> DataFrame:
        return joined.filter(condition).drop("_page", "_words")

    return filter_rows(is_absent), filter_rows(~is_absent)
