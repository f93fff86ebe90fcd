"""Multi-pattern search over arrays of word hashes.

See Wu and Manber, "A fast algorithm for multi-pattern searching", 1994. The alphabet here is a
whole vocabulary, so most blocks of a text occur in no pattern and allow the maximum shift.

The tables are purely hash-based and can be arbitrarily small: collisions shorten shifts and add
candidates, but never cause false negatives. Tables for different pattern sets can be merged
element-wise. The caller must verify each candidate against the patterns in its bucket.
"""

from typing import NamedTuple

import numpy as np

from workhorizon.llm.batches import extend_hashes

BLOCK_WORDS = 2
# To vectorize the scan, the text is split into lanes of this length whose cursors advance together.
LANE_WORDS = 256

_BLOOM_PROBES = 6


class Tables(NamedTuple):
    """Lookup tables for patterns of a single length, stored as byte arrays.

    ``brakes`` holds the amount subtracted from the maximum shift for each block. ``occupied`` is a
    Bloom filter used in place of the buckets, which rejects nearly all non-matching candidates.
    """

    brakes: np.ndarray
    occupied: np.ndarray


# The element-wise merge operation for each table.
TABLE_MERGE_OPS = Tables(np.maximum, np.bitwise_or)


def table_cells(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, sizes: Tables
) -> Tables:
    """Return the indices and values to set in each table for the patterns at ``starts``."""
    block_size = min(BLOCK_WORDS, width)
    last_block_starts = starts + width - block_size
    positions = np.arange(last_block_starts[-1] + 1)
    shifts = (
        last_block_starts[np.searchsorted(last_block_starts, positions)] - positions
    )
    positions = positions[shifts < _max_shift(width)]
    shift_reductions = (_max_shift(width) - shifts[positions]).astype(np.uint8)
    pattern_hashes = _hash_windows(word_hashes, starts, width)
    probes = [
        _bloom_probe_position(pattern_hashes, probe_index, sizes.occupied)
        for probe_index in range(_BLOOM_PROBES)
    ]
    slots = _hash_windows(word_hashes, positions, block_size) % np.uint64(sizes.brakes)
    return Tables((slots, shift_reductions), tuple(map(np.concatenate, zip(*probes))))


def candidate_starts(word_hashes: np.ndarray, width: int, tables: Tables) -> np.ndarray:
    """Return the start position of every pattern match, plus a few false positives."""
    starts = _scan_with_shift_table(word_hashes, tables.brakes, width)
    window_hashes = _hash_windows(word_hashes, starts, width)
    for probe_index in range(_BLOOM_PROBES):
        slots, bit_masks = _bloom_probe_position(
            window_hashes, probe_index, len(tables.occupied)
        )
        is_hit = tables.occupied[slots] & bit_masks > 0
        starts = starts[is_hit]
        window_hashes = window_hashes[is_hit]
    return starts


def bucket_keys(word_hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Pack the last block's hash (high bits) and the first block's hash (low bits) into a key.

    Including the first block keeps buckets small.
    """
    block_size = min(BLOCK_WORDS, width)
    suffixes, prefixes = (
        _hash_windows(word_hashes, offsets, block_size)
        for offsets in (starts + width - block_size, starts)
    )
    return (suffixes << np.uint64(32) | prefixes >> np.uint64(32)).view(np.int64)


def _scan_with_shift_table(
    word_hashes: np.ndarray, shift_reductions: np.ndarray, width: int
) -> np.ndarray:
    """Scan with the shift table for starts of windows whose last block may end a pattern."""
    block_size = min(BLOCK_WORDS, width)
    limit = len(word_hashes) - width + 1
    cursors = np.arange(0, limit, LANE_WORDS)
    lane_ends = np.minimum(cursors + LANE_WORDS, limit)
    candidates = [cursors[:0]]
    while len(cursors):
        slots = _hash_windows(
            word_hashes, cursors + width - block_size, block_size
        ) % np.uint64(len(shift_reductions))
        shift = _max_shift(width) - shift_reductions[slots]
        candidates.append(cursors[shift == 0])
        cursors = cursors + np.maximum(shift, 1)
        is_active = cursors < lane_ends
        cursors = cursors[is_active]
        lane_ends = lane_ends[is_active]
    return np.concatenate(candidates)


def _max_shift(width: int) -> int:
    return min(width - min(BLOCK_WORDS, width) + 1, 255)


def _hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    hashes = word_hashes[starts].astype(np.uint64)
    for offset in range(1, length):
        hashes = extend_hashes(hashes, word_hashes[starts + offset])
    return extend_hashes(hashes, 0)


def _bloom_probe_position(
    hashes: np.ndarray, probe_index: int, num_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte indices and bit masks for one Bloom filter probe."""
    mixed = extend_hashes(hashes + np.uint64(probe_index), 0)
    return mixed % np.uint64(num_bytes), (1 << (mixed >> np.uint64(61))).astype(
        np.uint8
    )
