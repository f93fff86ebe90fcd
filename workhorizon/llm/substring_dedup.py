"""Remove passages duplicated from earlier documents using relative Lempel-Ziv parsing.

Each document is greedily factorized against its reference: the blocks of earlier documents that
the corpus-wide index returns for it. A factor is the longest match in the reference, and counts
only if it spans at least one window. See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv
compression of genomes", 2010.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.llm import batches
from workhorizon.llm.columns import unwrap_rows, wrap_rows
from workhorizon.llm.substring_index import BLOCK_WORDS, with_references

WINDOW_WORDS = 50

_RESULT_TYPES = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "duplicate_spans": batches.SPANS_TYPE,
    "kept_text": "string",
}


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove passages of at least ``window`` words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original texts, so
    the first occurrence is always kept, as are repeats within one document. Adds ``n_words``,
    ``n_removed``, ``duplicate_spans`` (word offsets, end exclusive) and ``kept_text``, the
    remaining words joined by spaces. ``block_words`` affects only performance, not the result.

    Null or empty text has no words. Rows with the same id, including exact duplicates, are not
    deduplicated against each other. Rows with a null id keep all their words and are never used as
    a reference. Other columns pass through.
    """
    if window < 1 or block_words < 1:
        raise ValueError("window and block_words must be positive")

    def deduplicate_batch(texts: pa.Array, references: pa.Array) -> pa.Array:
        words = batches.split_words(texts)
        factors = [
            (row, *factor)
            for row in np.flatnonzero(references.is_valid())
            for factor in factorize(
                words.values[words.bounds[row] : words.bounds[row + 1]],
                _merge_reference_blocks(references[row].values),
                window,
            )
        ]
        rows, starts, ends = np.array(factors, np.int64).reshape(-1, 3).T
        return _remove_spans(words, batches.merge_spans(rows, starts, ends, len(texts)))

    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    dedup_udf = batches.text_udf(deduplicate_batch, f"struct<{fields}>")
    docs_with_refs = with_references(wrap_rows(docs), window, block_words)
    parsed = docs_with_refs.withColumn("parsed", dedup_udf("row.text", "references"))
    return unwrap_rows(
        parsed, **{name: F.col("parsed")[name] for name in _RESULT_TYPES}
    )


def factorize(
    words: pa.Array, reference: batches.TokenizedTexts, window: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each factor of at least ``window`` words; the rest are literals.

    A plain greedy parse resumes where a factor ends, and would miss a window that crosses that
    boundary. Instead, the next factor starts at the last such window found in the reference, if any.
    """
    token_ids = (
        pa.concat_arrays([words, reference.values])
        .dictionary_encode()
        .indices.to_numpy()
    )
    doc_tokens = token_ids[: len(words)]
    ref_tokens = token_ids[len(words) :]
    ref_starts = reference.window_starts(window)
    ref_hashes = batches.rolling_hashes(ref_tokens, window)[ref_starts]
    order = np.argsort(ref_hashes, kind="stable")
    ref_hashes, ref_starts = ref_hashes[order], ref_starts[order]
    doc_hashes = batches.rolling_hashes(doc_tokens, window)
    lower_bounds, upper_bounds = (
        np.searchsorted(ref_hashes, doc_hashes, side) for side in ("left", "right")
    )
    hits = np.flatnonzero(lower_bounds < upper_bounds)

    def find_factor_end(start: int) -> int:
        candidates = ref_starts[lower_bounds[start] : upper_bounds[start]]
        best_length = 0
        passage_ends = reference.bounds[reference.owners(candidates) + 1]
        max_lengths = np.minimum(passage_ends - candidates, len(doc_tokens) - start)
        while len(candidates):
            is_match = (
                doc_tokens[start : start + max_lengths[0]]
                == ref_tokens[candidates[0] : candidates[0] + max_lengths[0]]
            )
            best_length = max(
                best_length, max_lengths[0] if is_match.all() else is_match.argmin()
            )
            if start + best_length == len(doc_tokens):
                break
            # Only candidates that also match the next word can produce a longer match.
            viable = np.flatnonzero(max_lengths[1:] > best_length) + 1
            viable = viable[
                ref_tokens[candidates[viable] + best_length]
                == doc_tokens[start + best_length]
            ]
            candidates = candidates[viable]
            max_lengths = max_lengths[viable]
        return start + best_length if best_length >= window else 0

    end, hit_idx = 0, 0
    while hit_idx < len(hits):
        stop_idx = max(np.searchsorted(hits, end, "right"), hit_idx + 1)
        for start in hits[hit_idx:stop_idx][::-1]:
            if factor_end := find_factor_end(start):
                if factor_end > end:
                    end = factor_end
                    yield start, end
                break
        hit_idx = stop_idx


def _merge_reference_blocks(blocks: pa.StructArray) -> batches.TokenizedTexts:
    """Tokenize sorted reference blocks, merging consecutive blocks of a source into one text."""
    words = batches.split_words(blocks.field("words"))
    source_ids, block_ids = (
        blocks.field(name).to_numpy() for name in ("source", "block")
    )
    is_boundary = (np.diff(source_ids) != 0) | (np.diff(block_ids) != 1)
    return words._replace(
        bounds=words.bounds[np.concatenate([[True], is_boundary, [True]])]
    )


def _remove_spans(words: batches.TokenizedTexts, spans: pa.Array) -> pa.Array:
    rows = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (spans.values.field(name).to_numpy() for name in ("start", "end"))
    n_removed = np.bincount(rows, ends - starts, len(spans)).astype(np.int64)
    keep_mask = np.ones(len(words.values), bool)
    keep_mask[batches.concat_ranges(words.bounds[rows] + starts, ends - starts)] = False
    bounds = words.bounds - np.append(0, np.cumsum(n_removed))
    remaining_words = pa.LargeListArray.from_arrays(
        bounds, words.values.filter(keep_mask)
    )
    return batches.to_struct_array(
        n_words=words.counts,
        n_removed=n_removed,
        duplicate_spans=spans,
        kept_text=pc.binary_join(remaining_words, pa.scalar(" ", words.values.type)),
    )
