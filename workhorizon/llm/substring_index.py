"""Find the blocks of earlier documents that each document must be parsed against.

Shuffling one hash per word would cost more than shuffling the corpus. Instead, consecutive windows
with the same minimizer (the smallest hash of a short n-gram in the window) are indexed as one run.
Equal windows have equal minimizers, so a run whose minimizer appears in no other document is
unique, and a run identical to its minimizer's first run is a full duplicate. Only the remaining
runs are indexed per window. See Roberts et al., "Reducing storage requirements for biological
sequence comparison", 2004.

A document references only the first occurrence of each window, so the number of references grows
linearly, not quadratically, with the number of documents sharing a passage. These are reduced to a
minimal cover of the duplicated words, which limits the reference text to a few times the document's
size. Hashes are 64-bit. A collision can hide a duplicate but cannot cause a word to be removed,
because the parser compares the actual words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize, releasing_shuffles
from workhorizon.llm.batches import (
    concat_ranges,
    iter_slices,
    split_words,
    rolling_hashes,
    hash_words,
)
from workhorizon.llm.columns import evaluate_once, extract_words
from workhorizon.llm.membership import split_by_bloom_filter
from workhorizon.operators.joins import join_lookup
from workhorizon.operators.reshape import union_all

BLOCK_WORDS = 32


def with_references(
    df: DataFrame, window_size: int, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add ``references`` to each ``row`` struct: earlier text covering all its duplicated words.

    References are a sorted array of (``source``, ``block``, ``words``) structs, or null if there
    are none. Nearly all rows that share no text with another row avoid the shuffle.
    """
    df = df.withColumn("doc_id", F.col("row.doc_id").cast("bigint"))
    with releasing_shuffles(df.sparkSession):
        shared_runs = materialize(
            _find_shared_runs(df.select("doc_id", "row.text").dropna(), window_size)
        )
        unique_docs, candidate_docs = split_by_bloom_filter(df, shared_runs, ["doc_id"])
        row_id = F.monotonically_increasing_id()
        docs_with_runs = materialize(
            candidate_docs.join(shared_runs, "doc_id", "left").withColumn(
                "number", row_id
            )
        )
        texts = docs_with_runs.select("*", "row.text").drop("row")
        required_blocks = materialize(
            _required_blocks(
                _find_earliest_matches(texts.dropna(), window_size),
                window_size,
                block_words,
            )
        )
        blocks = materialize(_extract_blocks(texts, required_blocks, block_words))
    block = F.struct("source", "block", "words")
    references = (
        join_lookup(required_blocks, blocks, ["source", "block"], "inner")
        .groupBy("number")
        .agg(F.sort_array(F.collect_list(block)).alias("references"))
    )
    matched_row_ids = required_blocks.select("number").distinct()
    unmatched, maybe_matched = split_by_bloom_filter(
        docs_with_runs.select("row", "number"), matched_row_ids, ["number"]
    )
    parts = [unique_docs, unmatched, maybe_matched.join(references, "number", "left")]
    return union_all(parts).select("row", "references")


def _prefiltered_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Inner join after a Bloom filter prefilter, for inputs where most rows have no match."""
    lookup = materialize(lookup)
    return join_lookup(
        split_by_bloom_filter(df, lookup, [join_key])[1], lookup, [join_key], "inner"
    )


class _MinimizerRuns:
    """The word windows of a batch of texts, grouped into runs that share a minimizer."""

    def __init__(self, texts: pa.Array, window_size: int):
        words = split_words(texts)
        word_hashes = hash_words(words.values)
        ngram_size = -(-window_size // 4)
        starts = words.window_starts(window_size)
        minimizers = _sliding_minimum(
            rolling_hashes(word_hashes, ngram_size), window_size - ngram_size + 1
        )[starts]
        self.hashes = rolling_hashes(word_hashes, window_size)[starts]
        self.rows = np.repeat(
            np.arange(len(texts)), np.maximum(words.counts - window_size + 1, 0)
        )
        self.places = starts - words.bounds[self.rows]
        self.firsts = np.flatnonzero(
            (self.places == 0) | (minimizers != np.roll(minimizers, 1))
        )
        self.lengths = np.diff(self.firsts, append=len(starts))
        self.minimizers = minimizers[self.firsts].view(np.int64)
        mixed = self.hashes ^ self.hashes >> np.uint64(29)
        self.digests = np.add.reduceat(mixed, self.firsts).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_shared_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """Collect, per document, the digests of runs whose minimizer appears in another document.

    A run is ``alike`` if it equals the minimizer's first run, and ``varied`` otherwise. If any run
    is ``varied``, the first run is listed there too, so other runs' windows can match against it.
    """

    def extract_runs(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in record_batches
            for row_slice in iter_slices(batch["text"])
        ):
            runs = _MinimizerRuns(chunk["text"], window_size)
            columns = [
                chunk["doc_id"].take(runs.rows[runs.firsts]),
                runs.minimizers,
                runs.digests,
            ]
            yield pa.record_batch(columns, ["doc_id", "minimizer", "digest"])

    runs = materialize(
        texts.mapInArrow(extract_runs, "doc_id long, minimizer long, digest long")
    )
    shared_minimizers = (
        runs.groupBy("minimizer")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min_by("digest", "doc_id").alias("first_digest"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
            (F.min("digest") < F.max("digest")).alias("any_varied"),
        )
        .filter("is_shared")
    )
    digest = F.col("digest")
    matches_first_run = F.expr("digest = first_digest")
    needs_window_keys = ~matches_first_run | F.expr("any_varied AND doc_id = first_id")
    return (
        _prefiltered_join(runs, shared_minimizers, "minimizer")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(matches_first_run, digest)).alias("alike"),
            F.collect_set(F.when(needs_window_keys, digest)).alias("varied"),
        )
    )


def _find_earliest_matches(texts: DataFrame, window_size: int) -> DataFrame:
    """Match duplicated windows to their first occurrence in an earlier document.

    Each match spans ``count`` windows starting at word offset ``place`` in row ``number``. There is
    one join key per ``alike`` run and one per window of a ``varied`` run.
    """

    def extract_keys(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in record_batches
            for row_slice in iter_slices(batch["text"])
        ):
            runs = _MinimizerRuns(chunk["text"], window_size)
            alike_runs, varied_runs = (
                np.flatnonzero(pc.is_in(runs.digests, chunk[name].flatten()))
                for name in ("alike", "varied")
            )
            varied_windows = concat_ranges(
                runs.firsts[varied_runs], runs.lengths[varied_runs]
            )
            windows = np.append(runs.firsts[alike_runs], varied_windows)
            yield pa.record_batch(
                {
                    "key": np.append(
                        runs.digests[alike_runs],
                        runs.hashes[varied_windows].view(np.int64),
                    ),
                    "doc_id": chunk["doc_id"].take(runs.rows[windows]),
                    "number": chunk["number"].take(runs.rows[windows]),
                    "place": runs.places[windows],
                    "count": np.append(
                        runs.lengths[alike_runs], np.ones_like(varied_windows)
                    ),
                }
            )

    schema = "key bigint, doc_id bigint, number bigint, place bigint, count bigint"
    keys = materialize(texts.mapInArrow(extract_keys, schema))
    earliest = F.min(F.struct("doc_id", "number", "place")).alias("first")
    first_occurrences = (
        keys.groupBy("key")
        .agg(earliest, F.count("*").alias("uses"))
        .filter("uses > 1")
        .select("key", "first.*")
        .toDF("key", "source_id", "source", "source_place")
    )
    return _prefiltered_join(keys, first_occurrences, "key").filter(
        "source_id < doc_id"
    )


def _required_blocks(
    matches: DataFrame, window_size: int, block_words: int
) -> DataFrame:
    """Return the (``source``, ``block``) pairs that each row ``number`` is parsed against."""

    def get_covering_blocks(row_matches: pa.ListScalar) -> list[tuple[int, int]]:
        sources, shifts, starts, counts = (
            field.to_numpy() for field in row_matches.values.flatten()
        )
        cover = _minimal_match_cover(
            sources, shifts, starts, starts + counts + window_size - 1
        )
        spans = (
            (source, start // block_words, (end - 1) // block_words)
            for source, start, end in cover
        )
        return sorted(
            {
                (source, block)
                for source, first, last in spans
                for block in range(first, last + 1)
            }
        )

    def select_blocks(matches_by_row: pa.Array) -> pa.Array:
        return_type = pa.list_(pa.struct({"source": pa.int64(), "block": pa.int32()}))
        return pa.array(list(map(get_covering_blocks, matches_by_row)), return_type)

    match = F.struct("source", F.col("source_place") - F.col("place"), "place", "count")
    select_blocks_udf = F.arrow_udf(
        select_blocks, "array<struct<source: bigint, block: int>>"
    )
    matches_by_row = matches.groupBy("number").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return matches_by_row.select("number", F.inline(select_blocks_udf("matches")))


def _minimal_match_cover(
    sources: np.ndarray, shifts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Reduce one text's sorted matches to a minimal cover, returned as spans in their sources.

    Contiguous matches are merged first. The result covers no word more than twice.
    """
    extends_previous = (
        (np.diff(sources) == 0) & (np.diff(shifts) == 0) & (starts[1:] <= ends[:-1])
    )
    group_starts = np.flatnonzero(np.append(True, ~extends_previous))
    merged = (
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
        sources[group_starts],
        shifts[group_starts],
    )
    cover = []
    for start, end, source, shift in sorted(
        zip(*(column.tolist() for column in merged))
    ):
        if cover and end <= cover[-1][1]:
            continue
        while cover and (
            start == cover[-1][0] or (len(cover) > 1 and start <= cover[-2][1])
        ):
            cover.pop()
        cover.append((start, end, source, shift))
    return ((source, start + shift, end + shift) for start, end, source, shift in cover)


def _extract_blocks(
    texts: DataFrame, required_blocks: DataFrame, block_words: int
) -> DataFrame:
    def slice_block(words, block):
        text = F.array_join(F.slice(words, block * block_words + 1, block_words), " ")
        return F.struct(block.alias("block"), text.alias("words"))

    block_ids = materialize(
        required_blocks.groupBy("source").agg(F.collect_set("block").alias("blocks"))
    )
    blocks = evaluate_once(
        extract_words("text"),
        lambda words: F.transform("blocks", lambda block: slice_block(words, block)),
    )
    _, sources = split_by_bloom_filter(
        texts.selectExpr("number AS source", "text"), block_ids, ["source"]
    )
    return sources.join(block_ids, "source").select("source", F.inline(blocks))
