"""An inverted index from trigrams to documents, using built-in Spark operations.

Posting lists are split into blocks of 64 consecutive ids, each stored as a bitmap in one long. A
common trigram therefore becomes many small rows rather than a hot key, and posting lists can be
intersected with bitwise operations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.llm.columns import evaluate_once
from workhorizon.llm.trigram_query import Query

# Split texts into pieces of this size first, so exploded trigram rows don't carry the full text.
PIECE_BYTES = 512


def posting_block_id(doc_id: Column) -> Column:
    """Return a document's posting block id. Rows with a null id share the postings of id 0."""
    return F.shiftright(_posting_id(doc_id), 6)


def bit_of(doc_id: Column) -> Column:
    bit_index = _posting_id(doc_id).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def _posting_id(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("bigint"), F.lit(0))


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Index the byte trigrams of lowercased text as ``trigram``, ``block`` and a ``docs`` bitmap.

    Save the index to search for new patterns later. Otherwise it is computed only for the queried
    trigrams, because Spark pushes that filter below the aggregation.
    """

    def split_into_pieces(content: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(PIECE_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(content, start, PIECE_BYTES + 2)
        )

    doc_id = F.col("doc_id")
    return (
        docs.select(
            posting_block_id(doc_id).alias("block"),
            bit_of(doc_id).alias("bit"),
            F.explode(
                evaluate_once(F.lower("text").cast("binary"), split_into_pieces)
            ).alias("piece"),
        )
        .filter(F.length("piece") >= 3)
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("piece") - 2)))
        .groupBy(
            F.substring("piece", F.col("start"), 3).cast("string").alias("trigram"),
            "block",
        )
        .agg(F.bit_or("bit").alias("docs"))
    )


def candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that has a candidate, with one ``candidates`` bitmap per query."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))

    def evaluate(term: str | Query) -> Column:
        if isinstance(term, str):
            return F.coalesce(F.col("postings")[term], F.lit(0))
        bitmaps = map(evaluate, term.terms)
        return reduce(
            lambda a, b: a.bitwiseAND(b) if term.needs_all else a.bitwiseOR(b), bitmaps
        )

    return (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "docs"))).alias(
                "postings"
            )
        )
        .select("block", F.array(*map(evaluate, queries)).alias("candidates"))
        .filter(F.exists("candidates", lambda bitmap: bitmap != 0))
    )
