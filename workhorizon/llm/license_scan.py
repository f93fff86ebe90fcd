"""Detect license notices using conditional compression.

Text that contains a notice compresses much better with that notice as the dictionary. Each window
around a trigger phrase is compressed with every template, and the templates are ranked by
compression gain. Candidates are then verified by a word-level comparison that extends to the end
of the sentence.
"""

import operator
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.llm.batches import text_udf
from workhorizon.llm.columns import unwrap_rows, wrap_rows
from workhorizon.llm.license_sentences import Match, Passage, parse_notices
from workhorizon.llm.license_templates import (
    TRIGGER_PHRASES,
    DISCRIMINATIVE_WORDS,
    NOTICE,
    TEMPLATES,
    UNKNOWN_LICENSE,
    Template,
)

MIN_COMPRESSION_GAIN = 0.4
MIN_MATCH_RATIO = 0.8

_MIN_STRIDE = 16
_NOTICES_TYPE = """array<struct<license: string, start: bigint, end: bigint, saving: double,
    missing_words: array<string>, added_words: array<string>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    triggers: Sequence[str] = TRIGGER_PHRASES,
    min_saving: float = MIN_COMPRESSION_GAIN,
    min_agreement: float = MIN_MATCH_RATIO,
) -> DataFrame:
    """Add the columns ``notices`` (in text order) and ``licenses`` (sorted, distinct identifiers).

    Each notice has a ``license``, ``start`` and ``end`` offsets in code points, a ``saving`` (the
    compression gain relative to the template's gain on itself), ``missing_words`` (only in the
    template) and ``added_words`` (only in the text).

    Only candidates with a gain of at least ``min_saving`` are verified. A license name must match
    every word, and a full notice needs a match ratio of at least ``min_agreement``. Case,
    punctuation and articles are ignored. Overlapping matches resolve to the template with the best
    word-level match, with ties broken by compression gain.

    Negated notices are dropped. A notice that differs in a version or condition, or grants a
    license that has no template, is reported as ``LicenseRef-Unknown``. An SPDX tag yields every
    license it lists.

    Null or empty texts have no notices. Runtime is linear in text length. Rows are scanned
    independently, without deduplication, and other columns pass through. Only texts that contain
    one of the ``triggers`` are sent from the JVM to Python.
    """
    pattern = "(?i)" + "|".join(
        r"[\W_]+".join(map(re.escape, phrase.split())) for phrase in triggers
    )
    notice_templates = (template for template in templates if template.kind == NOTICE)
    if unreachable := [
        t.license for t in notice_templates if not re.search(pattern, t.wording)
    ]:
        raise ValueError(f"no cue occurs in the template of {', '.join(unreachable)}")

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = LicenseScanner(templates, min_saving, min_agreement)

        def scan_text(text: str) -> list[tuple]:
            passage = Passage(text)
            return [
                match[:-1]
                for match in scanner.notices(
                    passage, _find_candidate_word_indices(passage, pattern)
                )
            ]

        types = [
            pa.string(),
            pa.int64(),
            pa.int64(),
            pa.float64(),
            *[pa.list_(pa.string())] * 2,
        ]
        results = [scan_text(text) if text else [] for text in texts.to_pylist()]
        return pa.array(results, pa.list_(pa.struct(zip(Match._fields, types))))

    # Prefilter on each trigger's longest word, which rejects most texts much faster than the regex.
    keywords = sorted({max(phrase.lower().split(), key=len) for phrase in triggers})
    has_keyword = reduce(operator.or_, map(F.col("lowered").contains, keywords))
    candidate = F.when(
        has_keyword & F.col("row.text").rlike(pattern), F.make_valid_utf8("row.text")
    )
    wrapped_df = wrap_rows(docs, lowered=F.lower("text"))
    return unwrap_rows(
        wrapped_df.withColumn(
            "notices", text_udf(scan_batch, _NOTICES_TYPE)(candidate)
        ),
        licenses=F.sort_array(F.array_distinct("notices.license")),
        notices=F.col("notices"),
    )


class _TemplateDictionary:
    """A tokenized template and a compressor that uses it as its dictionary."""

    def __init__(self, template: Template, baseline: zstandard.ZstdCompressor):
        self.template = template
        self.words = Passage(template.wording).words
        # Windows span two strides, so any occurrence of the template fits entirely in one window.
        self.stride = max(1 << (len(self.words) * 5 // 4).bit_length(), _MIN_STRIDE)
        content = _encode_words(self.words)
        self.compressor = _build_compressor(content)
        self.best_saving = len(baseline.compress(content)) - len(
            self.compressor.compress(content)
        )


class LicenseScanner:
    def __init__(
        self, templates: Sequence[Template], min_saving: float, min_agreement: float
    ):
        self.plain = _build_compressor(b"")
        dictionaries = (
            _TemplateDictionary(template, self.plain) for template in templates
        )
        self.dictionaries = sorted(
            dictionaries, key=lambda dictionary: dictionary.stride
        )
        self.min_saving = min_saving
        self.min_agreement = min_agreement

    def notices(self, passage: Passage, word_indices: Sequence[int]) -> Iterator[Match]:
        """Find notices in the windows that contain any of ``word_indices``."""
        ranked = sorted(self._winners(passage.words, word_indices), key=lambda c: -c[0])
        verified = (match for c in ranked for match in self._confirm(passage.words, *c))
        covered = bytearray(len(passage.words))
        matches = {}
        for match in sorted(verified, key=_match_score, reverse=True):
            if not any(covered[match.start : match.end]):
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                matches[match.start] = match
        return parse_notices(passage, matches)

    def _winners(
        self, words: list[str], word_indices: Sequence[int]
    ) -> Iterator[tuple[float, _TemplateDictionary, int, int]]:
        for stride, group in groupby(
            self.dictionaries, lambda dictionary: dictionary.stride
        ):
            dictionaries = list(group)
            window_ids = {
                max(i // stride - offset, 0) for i in word_indices for offset in (0, 1)
            }
            for start in sorted(window_id * stride for window_id in window_ids):
                content = _encode_words(words[start : start + 2 * stride])
                baseline_size = len(self.plain.compress(content))
                for dictionary in dictionaries:
                    saved = baseline_size - len(dictionary.compressor.compress(content))
                    if saved >= self.min_saving * dictionary.best_saving:
                        yield saved / dictionary.best_saving, dictionary, start, start + 2 * stride

    def _confirm(
        self,
        words: list[str],
        gain: float,
        dictionary: _TemplateDictionary,
        start: int,
        end: int,
    ) -> Iterator[Match]:
        """Yield each template match in a window, marking materially different ones as unknown."""
        expected, window, (license, _, kind) = (
            dictionary.words,
            words[start:end],
            dictionary.template,
        )
        min_ratio = self.min_agreement if kind == NOTICE else 1
        if sum(map(set(window).__contains__, expected)) < min_ratio * len(expected):
            return
        alignment = _align(expected, window)
        matched_indices = {start + i for i in alignment.values()}
        match_start = min(matched_indices)
        match_end = max(matched_indices) + 1
        if len(alignment) < min_ratio * max(len(expected), match_end - match_start):
            return
        missing = [word for i, word in enumerate(expected) if i not in alignment]
        added = [
            words[i] for i in range(match_start, match_end) if i not in matched_indices
        ]
        if DISCRIMINATIVE_WORDS.intersection(missing + added) or any(
            w[0].isdigit() for w in missing
        ):
            license = UNKNOWN_LICENSE
        yield Match(license, match_start, match_end, gain, missing, added, kind)
        for remaining_span in ((start, match_start), (match_end, end)):
            yield from self._confirm(words, gain, dictionary, *remaining_span)


def _find_candidate_word_indices(passage: Passage, pattern: str) -> list[int]:
    """Return word indices from each trigger to its sentence end, padded in case it continues."""
    word_indices, end = set(), 0
    for match in re.finditer(pattern, passage.text):
        start = max(bisect_left(passage.ends, match.start()), end)
        end = max(bisect_left(passage.starts, match.end()), end)
        while not passage.opens_sentence(end):
            end += 1
        word_indices.update(range(start, end + _MIN_STRIDE))
    return sorted(word_indices)


def _match_score(match: Match) -> int:
    """Return the number of words that match the template, minus added and missing words."""
    return (
        match.end - match.start - 2 * len(match.added_words) - len(match.missing_words)
    )


def _align(expected: list[str], window: list[str]) -> dict[int, int]:
    """Map template word indices to window indices, anchored on the longest contiguous match."""
    anchor = SequenceMatcher(
        None, expected, window, autojunk=False
    ).find_longest_match()
    padding = len(expected) // 4
    start = max(anchor.b - anchor.a - padding, 0)
    context = window[start : anchor.b - anchor.a + len(expected) + padding]
    blocks = SequenceMatcher(
        None, expected, context, autojunk=False
    ).get_matching_blocks()
    return {
        a + offset: start + b + offset
        for a, b, size in blocks
        for offset in range(size)
    }


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST, hash_log=10, chain_log=8, min_match=7
    )
    return zstandard.ZstdCompressor(
        dict_data=raw_dict if dictionary else None, compression_params=params
    )


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode each word as a 16-byte hash, so even a three-letter name yields a compression gain.

    The padding prevents short inputs from being stored uncompressed.
    """
    return b"".join(
        [b" ", *map(xxhash.xxh3_128_digest, map(str.encode, words)), bytes(64)]
    )
