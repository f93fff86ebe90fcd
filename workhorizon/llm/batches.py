"""Vectorized text processing within a task, with batches sliced to bound memory usage."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF whose first argument is a text column, treating nulls as empty strings.

    ``func`` receives about ``SLICE_BYTES`` of text per call, regardless of Spark's batch size.
    """

    def apply_in_slices(texts: pa.Array, *other_arrays: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [
                func(texts[rows], *(array[rows] for array in other_arrays))
                for rows in iter_slices(texts)
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices. A slice may exceed ``target_bytes`` by less than its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = (np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1).tolist()
    return map(slice, [0, *split_points], [*split_points, len(texts)])


class TokenizedTexts(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every ``width``-word window that does not cross a text boundary."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(tokens).to_numpy() > 0
    empty_indices = np.flatnonzero(~is_word)
    return TokenizedTexts(
        tokens.filter(is_word), offsets - np.searchsorted(empty_indices, offsets)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per word, stable across tasks. Each distinct word is hashed once."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()]


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray | int) -> np.ndarray:
    """Extend each n-gram hash with the hash of the next word."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(32)) + np.uint64(next_hashes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def join_ngrams(words: pa.Array, starts: np.ndarray, widths: np.ndarray) -> pa.Array:
    """Return the space-separated n-gram for each start position and width."""
    offsets = np.append(0, np.cumsum(widths))
    ngrams = pa.LargeListArray.from_arrays(
        offsets, words.take(concat_ranges(starts, widths))
    )
    return pc.binary_join(ngrams, pa.scalar(" ", words.type))


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of each sliding window of ``width`` symbols."""
    num_windows = max(len(symbols) - width + 1, 0)
    power = 0x9E3779B97F4A7C15
    hashes = np.zeros(num_windows, np.uint64)
    offset = 0
    block_hashes = symbols.astype(np.uint64)
    for block_size in (1 << bit for bit in range(width.bit_length())):
        if width & block_size:
            hashes = (
                hashes * np.uint64(power) + block_hashes[offset : offset + num_windows]
            )
            offset += block_size
        block_hashes = (
            block_hashes[:-block_size] * np.uint64(power) + block_hashes[block_size:]
        )
        power = power * power % (1 << 64)
    return hashes


def group_values_by_row(
    values: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.Array:
    """Group values into one list per row. The values must already be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_count: int
) -> pa.Array:
    """Merge each row's overlapping or adjacent spans and return them sorted, as ``SPANS_TYPE``."""
    order = np.lexsort((starts, row_indices))
    row_indices, starts, ends = (
        array[order].astype(np.int64) for array in (row_indices, starts, ends)
    )
    row_offsets = row_indices << 32
    max_ends = np.maximum.accumulate(ends + row_offsets)
    is_new_span = np.ones(len(row_indices), bool)
    is_new_span[1:] = (starts + row_offsets)[1:] > max_ends[:-1]
    spans = to_struct_array(
        start=starts[is_new_span],
        end=(max_ends - row_offsets)[np.roll(is_new_span, -1)],
    )
    return group_values_by_row(spans, row_indices[is_new_span], row_count)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
