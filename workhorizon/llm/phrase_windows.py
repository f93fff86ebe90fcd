"""Per-task phrase mining: split texts into sliding word windows and count their prefixes.

Each occurrence of a phrase is a prefix of the window that starts at its position. Windows are
bucketed by their first word, so all occurrences of a phrase are co-located. A prefix that is too
frequent for one bucket (listed in ``common``) is pre-aggregated locally instead, and its windows'
bucket key is extended with the next word.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from workhorizon.llm import batches

CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
SPACES = b" \t"

_IS_CLAUSE_DELIMITER = np.isin(np.arange(256), list(CLAUSE_DELIMITERS))
_NORMALIZATION_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_NORMALIZATION_TABLE[list(CLAUSE_DELIMITERS + SPACES)] = ord(" ")

# Takes distinct phrases and their counts, and returns a mask of those to report and extend.
PhraseSelector = Callable[[pa.Array, np.ndarray], np.ndarray]


class Windows(NamedTuple):
    """Window ``texts`` and ``counts``. Each represents its prefixes of at least ``shortest`` words."""

    texts: pa.Array
    counts: np.ndarray
    shortest: np.ndarray

    def take(self, indices: np.ndarray) -> "Windows":
        return Windows(*(column.take(indices) for column in self))


def split_clauses(texts: pa.Array) -> batches.TokenizedTexts:
    """Split texts into clauses and tokenize each one, lowercasing ASCII letters."""
    raw = np.frombuffer(_join_lines(texts.cast(pa.large_binary())), np.uint8)
    offsets = np.concatenate(
        [[0], np.flatnonzero(_IS_CLAUSE_DELIMITER[raw]), [len(raw)]]
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_NORMALIZATION_TABLE[raw])]
    return batches.split_words(
        pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    )


def hash_prefixes(words: batches.TokenizedTexts, max_words: int) -> np.ndarray:
    """Hash every prefix of every window."""
    word_hashes = batches.hash_words(words.values)
    prefix_hashes = []
    keys = word_hashes
    for length in range(1, max_words + 1):
        prefix_hashes.append(keys[words.window_starts(length)])
        keys = batches.extend_hashes(keys[:-1], word_hashes[length:])
    return np.concatenate(prefix_hashes)


def build_window_blocks(
    words: batches.TokenizedTexts, max_words: int, common: np.ndarray, buckets: int
) -> Iterator[tuple[int, bytes]]:
    """Yield one block of distinct windows per bucket. The empty window holds the total word count."""
    word_hashes = batches.hash_words(words.values)
    starts = np.arange(len(word_hashes))
    keys = word_hashes
    max_widths = np.minimum(
        np.repeat(words.bounds[1:], words.counts) - starts, max_words
    )
    values = words.values.cast(pa.large_binary())
    window_parts = [
        Windows(
            pa.array([b""], values.type), np.array([len(word_hashes)]), np.array([1])
        )
    ]
    key_parts = [np.zeros(1, np.uint64)]
    for length in range(1, max_words + 1):
        is_common = np.searchsorted(common, keys) < np.searchsorted(
            common, keys, side="right"
        )
        widths = np.where(is_common, length, max_widths[starts])
        encoded = batches.join_ngrams(values, starts, widths).dictionary_encode()
        codes = encoded.indices.to_numpy()
        n_unique = len(encoded.dictionary)
        window_parts.append(
            Windows(encoded.dictionary, np.bincount(codes), np.full(n_unique, length))
        )
        key_parts.append(np.zeros(n_unique, np.uint64))
        key_parts[-1][codes] = keys
        can_extend = widths < max_widths[starts]
        starts = starts[can_extend]
        keys = batches.extend_hashes(keys[can_extend], word_hashes[starts + length])
    # Sort by key so that windows with the same prefix are adjacent and compress well.
    keys = np.concatenate(key_parts)
    order = np.argsort(keys)
    windows = _concat_windows(window_parts)
    bucket_ids = (keys[order] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(bucket_ids)) + 1), len(bucket_ids)]
    ):
        yield int(bucket_ids[start]), _serialize_windows(windows.take(order[start:end]))


def count_prefixes(
    blocks: pa.Array, selector: PhraseSelector
) -> tuple[pa.Array, np.ndarray]:
    """Return the selected phrases in ``blocks`` and their counts, shortest phrases first.

    A phrase is never more frequent than its prefix, so only selected phrases are extended.
    """
    windows = _concat_windows([_deserialize_windows(block.as_py()) for block in blocks])
    word_lists = pc.split_pattern(windows.texts, b" ")
    words = batches.TokenizedTexts(
        word_lists.flatten(), word_lists.offsets.to_numpy().astype(np.int64)
    )
    max_widths, phrases, totals = words.counts, [], []
    for length in range(1, max_widths.max() + 1):
        rows = np.flatnonzero((windows.shortest <= length) & (length <= max_widths))
        widths = np.full(len(rows), length)
        encoded = batches.join_ngrams(
            words.values, words.bounds[rows], widths
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        counts = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(counts, codes, windows.counts[rows])
        is_selected = selector(encoded.dictionary, counts)
        phrases.append(encoded.dictionary.filter(is_selected))
        totals.append(counts[is_selected])
        max_widths[rows[~is_selected[codes]]] = 0
    return pa.concat_arrays(phrases), np.concatenate(totals)


def _join_lines(texts: pa.Array) -> bytes:
    text_list = pa.LargeListArray.from_arrays([0, len(texts)], texts)
    return pc.binary_join(text_list, pa.scalar(b"\n", texts.type))[0].as_py()


def _concat_windows(parts: list[Windows]) -> Windows:
    texts, counts, min_widths = zip(*parts)
    return Windows(
        pa.concat_arrays(texts), np.concatenate(counts), np.concatenate(min_widths)
    )


def _serialize_windows(windows: Windows) -> bytes:
    """Serialize windows to a zstd-compressed block.

    Layout: number of windows, counts, minimum prefix lengths, then newline-delimited texts.
    """
    counts = np.append(len(windows.counts), windows.counts).astype("<u4")
    parts = (
        counts.tobytes(),
        windows.shortest.astype(np.uint8).tobytes(),
        _join_lines(windows.texts),
    )
    return zstandard.compress(b"".join(parts), 1)


def _deserialize_windows(block: bytes) -> Windows:
    raw = zstandard.decompress(block)
    n_windows = int.from_bytes(raw[:4], "little")
    lines = pa.array([raw[4 + 5 * n_windows :]], pa.large_binary())
    return Windows(
        pc.split_pattern(lines, b"\n").flatten(),
        np.frombuffer(raw, "<u4", n_windows, 4).astype(np.int64),
        np.frombuffer(raw, np.uint8, n_windows, 4 + 4 * n_windows).copy(),
    )
