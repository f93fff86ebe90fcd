"""Per-line features for the quality classifier. None depends on a language's vocabulary."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from workhorizon.llm.batches import split_words, rolling_hashes

# ASCII character classes. Any other character counts as a lowercase letter.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "separators": "|/\\_=~",
    "symbols": "#$%&*+<>@[]^`{}",
}
WORD_FEATURES = (
    "short_words",
    "stutter",
    "echoed_words",
    "echoed_phrases",
    "word_length",
    "words",
)
FEATURES = (*CHARACTER_CLASSES, *WORD_FEATURES, "blank")

_LETTER = len(CHARACTER_CLASSES)
_CONTINUATION = len(CHARACTER_CLASSES) + 1


def _classify_byte(byte: int) -> int:
    if 0x80 <= byte < 0xC0:
        return _CONTINUATION
    classes = enumerate(CHARACTER_CLASSES.values())
    return next(
        (class_id for class_id, chars in classes if chr(byte) in chars), _LETTER
    )


_BYTE_CLASS_TABLE = bytes(map(_classify_byte, range(256)))


class LineFeatures(NamedTuple):
    """Flattened line features for a batch. ``counts`` holds each text's line count (at least 1)."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Return each line's ``FEATURES`` vector and its length, including the line break."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_counts = pc.list_value_length(lines_by_text).to_numpy()
    class_counts = _count_character_classes(lines)
    lengths = class_counts[:, :_CONTINUATION].sum(axis=1)
    # The square root gives the most weight to the first few unusual characters in a line.
    char_features = np.sqrt(class_counts[:, :_LETTER] / np.maximum(lengths, 1)[:, None])
    word_features = _extract_word_features(
        lines, np.repeat(np.arange(len(texts)), line_counts)
    )
    return LineFeatures(
        np.column_stack([char_features, *word_features]), lengths + 1, line_counts
    )


def _count_character_classes(lines: pa.Array) -> np.ndarray:
    content = b"".join(lines.cast(pa.binary()).to_numpy(zero_copy_only=False))
    n_classes = _CONTINUATION + 1
    flat_indices = np.repeat(
        np.arange(len(lines)) * n_classes, pc.binary_length(lines).to_numpy()
    )
    flat_indices += np.frombuffer(content.translate(_BYTE_CLASS_TABLE), np.uint8)
    return np.bincount(flat_indices, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )


def _extract_word_features(lines: pa.Array, text_ids: np.ndarray) -> list[np.ndarray]:
    words = split_words(lines)
    line_ids = np.repeat(np.arange(len(lines)), words.counts)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    word_lengths = pc.binary_length(words.values).to_numpy()

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(line_ids[len(line_ids) - len(values) :], values, len(lines))
        return sums / np.maximum(words.counts, 1)

    trigram_hashes = rolling_hashes(text_ids[line_ids] << 32 | word_ids, 3)
    return [
        mean_per_line(word_lengths <= 3),
        mean_per_line(
            (word_ids[1:] == word_ids[:-1]) & (line_ids[1:] == line_ids[:-1])
        ),
        mean_per_line(_is_repeated(line_ids << 32 | word_ids)),
        mean_per_line(_is_repeated(trigram_hashes)),
        np.log1p(np.minimum(mean_per_line(word_lengths), 50)) / 2,
        np.log1p(np.minimum(words.counts, 200)) / 5,
        words.counts == 0,
    ]


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1
