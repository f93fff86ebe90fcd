"""Text statistics computed with built-in Spark expressions, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from workhorizon.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    text_or_empty,
    extract_words,
)

PHRASE_WORDS = 3
_POSITION_BITS = 32


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all 0 for null or blank text.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total code points.
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_exclamations``: characters in each class.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words in a three-word phrase that occurs more than once.
    """
    text = text_or_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("[0-9]"),
            "n_exclamations": count_chars("[!?]"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return evaluate_once(
        extract_words(text),
        lambda words: evaluate_once(lines, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated phrase.

    Duplicates are found by sorting. Hashes sort faster than strings, so they are used to select a
    few candidates for exact comparison.
    """
    num_phrases = F.greatest(F.size(words) - PHRASE_WORDS + 1, F.lit(0))

    def get_phrase(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(PHRASE_WORDS)]

    def unpack_phrase(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_phrase(start)).alias("phrase"), start.alias("start")
        )

    packed_hashes = F.transform(
        F.slice(words, 1, num_phrases),
        lambda _, start: F.shiftleft(
            F.xxhash64(*get_phrase(start)), _POSITION_BITS
        ).bitwiseOR(start),
    )
    candidates = _entries_with_duplicate_keys(
        packed_hashes, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    duplicates = _entries_with_duplicate_keys(
        F.transform(candidates, unpack_phrase), lambda entry: entry.phrase
    )
    covered_positions = F.transform(
        duplicates,
        lambda entry: F.sequence(entry.start, entry.start + PHRASE_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return entries whose key occurs more than once. Entries must sort primarily by that key."""
    return evaluate_once(
        F.sort_array(entries),
        lambda sorted_entries: F.filter(
            sorted_entries,
            lambda entry, index: (key(entry) == key(F.get(sorted_entries, index - 1)))
            | (key(entry) == key(F.get(sorted_entries, index + 1))),
        ),
    )
