"""Find benchmark passages in training documents using word-level Wu-Manber search.

The benchmark's shift tables are broadcast, so documents are scanned without a shuffle. Documents
with no candidate matches are clean and never shuffled. Only the rest are materialized, and their
candidates are joined by bucket to the benchmark's windows for exact comparison. The corpus is
therefore read twice, regardless of the benchmark's size.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.llm import batches
from workhorizon.llm.benchmark_index import (
    MAX_TABLE_BYTES,
    build_benchmark_index,
    tokenize_and_hash,
    extract_ngrams,
)
from workhorizon.llm.columns import unwrap_rows, wrap_rows
from workhorizon.llm.membership import split_by_bloom_filter
from workhorizon.llm.wu_manber import Tables, candidate_starts
from workhorizon.operators.joins import join_computed_lookup
from workhorizon.operators.reshape import union_all

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

_CANDIDATE_TYPE = "struct<start: bigint, width: bigint, bucket: bigint, phrase: string>"
_PHRASE_JOIN_KEYS = ["bucket", "phrase"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_table_bytes: int = MAX_TABLE_BYTES,
) -> DataFrame:
    """Flag document spans that match ``window`` consecutive words of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z
    lowercased. An item shorter than the window must match in full. Adds ``n_words``, ``hit_spans``
    (word positions, end exclusive), ``n_hit``, ``item_ids`` (distinct, sorted as strings) and
    ``contaminated`` (true if there is a match and at least ``min_hit_percent`` of words match).
    ``max_table_bytes`` caps the size of the single broadcast; it affects cost but not results.

    ``benchmark`` has ``item_id`` and ``text``. Items without words match nothing, items with a
    null id match but are not listed, and items that share a window are all listed. Null and empty
    documents are clean, as are all documents if the benchmark is empty. Rows are evaluated
    independently, including duplicates, and other columns pass through.
    """
    windows, tables = build_benchmark_index(benchmark, window, max_table_bytes)
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        {n: tuple(table) for n, table in tables.items()}
    )
    scan_udf = batches.text_udf(
        lambda texts: _scan(texts, broadcast_tables.value),
        f"struct<n_words: bigint, stops: array<{_CANDIDATE_TYPE}>>",
    )

    def scan_docs(has_candidates: bool) -> DataFrame:
        # A plain filter would be pushed below the projection and evaluate the UDF a second time.
        filtered = F.filter(
            F.array(scan_udf("row.text")),
            lambda s: (F.size(s.stops) > 0) == has_candidates,
        )
        return wrap_rows(docs).select("row", F.inline(filtered))

    candidate_docs = materialize(
        scan_docs(True).withColumn("number", F.monotonically_increasing_id())
    )
    hits = _verify_candidates(
        candidate_docs.select("number", F.inline("stops")), windows
    )
    all_docs = union_all(
        [scan_docs(False), candidate_docs.drop("stops").join(hits, "number", "left")]
    )
    n_words = F.col("n_words")
    spans = F.coalesce("spans", F.array().cast(batches.SPANS_TYPE))
    n_hit = F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return unwrap_rows(
        all_docs,
        n_words=n_words,
        hit_spans=spans,
        n_hit=n_hit,
        item_ids=F.coalesce("item_ids", F.array().cast("array<string>")),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
    )


def _scan(texts: pa.Array, tables: Mapping[int, tuple]) -> pa.Array:
    words, symbols = tokenize_and_hash(texts)
    starts_by_width = {
        n: candidate_starts(symbols, n, Tables(*table)) for n, table in tables.items()
    }
    doc_indices, candidates = [], []
    for width, starts in (starts_by_width or {1: np.arange(0)}).items():
        doc_indices.append(words.owners(starts))
        columns = extract_ngrams(words, symbols, starts, width)
        candidates.append(
            batches.to_struct_array(
                start=starts - words.bounds[doc_indices[-1]], **columns
            )
        )
    rows = np.concatenate(doc_indices)
    order = np.argsort(rows)
    by_row = batches.group_values_by_row(
        pa.concat_arrays(candidates).take(order), rows[order], len(texts)
    )
    return batches.to_struct_array(n_words=words.counts, stops=by_row)


def _verify_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the ``spans`` and ``item_ids`` of the matching windows per document ``number``."""

    def merge_row_spans(spans: pa.Array) -> pa.Array:
        endpoints = (field.to_numpy() for field in spans.flatten().flatten())
        return batches.merge_spans(
            pc.list_parent_indices(spans).to_numpy(), *endpoints, len(spans)
        )

    span = F.struct("start", (F.col("start") + F.col("width")).alias("end"))
    _, candidate_windows = split_by_bloom_filter(windows, candidates, ["bucket"])
    # Aggregate both sides by phrase first to avoid join fan-out between occurrences and items.
    phrase_items = candidate_windows.groupBy(*_PHRASE_JOIN_KEYS).agg(
        F.collect_set("item_id").alias("item_id")
    )
    occurrences = candidates.groupBy("number", *_PHRASE_JOIN_KEYS).agg(
        F.collect_list(span).alias("span")
    )
    return (
        join_computed_lookup(occurrences, phrase_items, _PHRASE_JOIN_KEYS, "inner")
        .select("number", F.inline(F.arrays_zip("span", "item_id")))
        .groupBy("number")
        .agg(
            F.collect_list("span").alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .withColumn("spans", F.arrow_udf(merge_row_spans, batches.SPANS_TYPE)("spans"))
        .withColumn("item_ids", F.sort_array("item_ids"))
    )
