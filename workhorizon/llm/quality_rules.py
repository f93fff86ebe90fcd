"""Readable quality rules: two fixed ones, then a decision list learned from labelled documents.

Applying them is one projection of built-in expressions.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.llm.columns import unwrap_rows, wrap_rows
from workhorizon.llm.decision_list import Rule, first_matching_rule, learn_rules
from workhorizon.llm.fitting import sample_labelled_docs
from workhorizon.llm.text_statistics import text_statistics

MAX_TRAINING_DOCS = 10_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# What a rule may test, as quotients of two text statistics.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS
) -> list[Rule]:
    """Rules that reject what ``labels`` (``doc_id``; ``quality`` 1 or 0) marks as bad.

    They are fitted to the statistics of at most ``max_docs`` labelled documents, less those that
    the fixed rules already cover. Null labels are ignored. Unless there are both good and bad
    examples, no rule is learned.
    """
    sample = sample_labelled_docs(docs, labels, max_docs).withColumn(
        "counts", text_statistics("text")
    )
    counts = F.col("counts")
    described = sample.select(
        "doc_id", "good", _fails_base_rules(counts), *_ratios(counts).values()
    )
    rows = sorted(row for row in described.collect() if not row[2])
    values = np.array([row[3:] for row in rows], float).reshape(-1, len(RATIOS))
    return learn_rules(
        dict(zip(RATIOS, values.T)), np.array([not row.good for row in rows], bool)
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add the counts of :func:`text_statistics` and a verdict with its reason.

    ``base_failed`` marks a text of under ``min_words`` words, as null and empty ones are, or with
    over ``max_repeat_percent`` of them in repeated phrases. ``rejected_by`` is the first of
    ``rules`` that holds, or null. ``kept`` means neither. A ratio with nothing to divide by is 0.
    Rows are judged one by one, repeats included, and other columns pass through.
    """
    counted = wrap_rows(docs, counts=text_statistics("text"))
    counts = F.col("counts")
    base_failed = _fails_base_rules(counts, min_words, max_repeat_percent)
    rejected_by = first_matching_rule(rules, _ratios(counts))
    return unwrap_rows(
        counted,
        **{name: counts[name] for name in counted.schema["counts"].dataType.names},
        base_failed=base_failed,
        rejected_by=rejected_by,
        kept=~base_failed & rejected_by.isNull(),
    )


def _fails_base_rules(
    counts: Column,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> Column:
    is_repetitive = 100 * counts.n_repeat_words > max_repeat_percent * counts.n_words
    return (counts.n_words < min_words) | is_repetitive


def _ratios(counts: Column) -> dict[str, Column]:
    return {
        name: counts[dividend] / F.greatest(counts[divisor], F.lit(1))
        for name, (dividend, divisor) in RATIOS.items()
    }
