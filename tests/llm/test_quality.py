"""Tests for the line-level quality classifier and the learned quality rules."""

from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import rows_of
from workhorizon.llm.decision_list import first_matching_rule, learn_rules
from workhorizon.llm.quality_classifier import (
    LineChainModel,
    chain_marginals,
    score_quality,
    train_quality_model,
)
from workhorizon.llm.quality_rules import (
    RATIOS,
    apply_quality_rules,
    learn_quality_rules,
)
from workhorizon.llm.queries import (
    document_quality,
    quality_rule_verdicts,
    training_labels,
)
from workhorizon.sources.tables import InputError

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def held_out_labels(table_rows):
    labels = table_rows("labels", "doc_id", "quality")
    return {
        doc_id: quality for doc_id, quality in labels if crc32(b"%d" % doc_id) % 3 == 1
    }


@pytest.fixture
def labelled(spark, prose):
    """Return documents and their labels. Low-quality examples are deliberately corrupted."""
    good = ["\n".join(prose(20) for _ in range(4)) for _ in range(40)]
    bad = [f"{prose(6)}\n{text.replace(' ', '### ')}" for text in good[:15]]
    labels = [(1000 + i, int(i < 40)) for i in range(55)]
    labels += [(None, 0), (1000, None), (1001, 1), (-5, 0), (999_999, 0)]
    return list(enumerate(good + bad, 1000)), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


def test_training_excludes_held_out_labels(spark, folder, table_rows, held_out_labels):
    train_ids = {row.doc_id for row in training_labels(spark, folder).collect()}
    assert train_ids == {doc_id for (doc_id,) in table_rows("labels", "doc_id")} - set(
        held_out_labels
    )


def test_classifier_recall_on_held_out_documents(
    spark, folder, sample_docs, held_out_labels
):
    rows = {row.doc_id: row for row in document_quality(spark, folder).collect()}
    assert len(rows) == len(sample_docs)
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 3 == 1) for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        ids = [
            doc_id for doc_id, quality in held_out_labels.items() if quality == label
        ]
        assert (
            np.mean([rows[doc_id].predicted == label for doc_id in ids]) >= min_recall
        )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    counts = np.array([1, 7, 2, 5])
    emissions = rng.normal(0, 2, counts.sum())
    transitions = rng.normal(size=(2, 2))
    expected, expected_pairs = [], np.zeros((2, 2))
    for chain in np.split(emissions, np.cumsum(counts)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            paths @ chain + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        weights /= weights.sum()
        expected += list(weights @ paths)
        np.add.at(expected_pairs, (paths[:, :-1], paths[:, 1:]), weights[:, None])
    marginals, pairs = chain_marginals(emissions, transitions, counts)
    assert np.allclose(marginals, expected) and np.allclose(pairs, expected_pairs)


def test_scores_edge_case_documents(
    with_clashing_columns, collect_intact, odd_docs, labelled
):
    examples, labels = labelled
    mixed = f"{examples[0][1]}\n{examples[1][1]}\n{examples[45][1]}"
    docs = with_clashing_columns(
        [*examples, *odd_docs, (1, mixed), (2, "a b\n" * 100_000)]
    )
    rows = collect_intact(score_quality(docs, train_quality_model(docs, labels)))
    assert len(rows) == len(examples) + len(odd_docs) + 2
    for row in rows:
        lengths = [len(line) + 1 for line in (row.text or "").split("\n")]
        assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))
    by_id = {row.doc_id: row for row in rows}
    assert [by_id[doc_id].score > 0.5 for doc_id, _ in examples] == [True] * 40 + [
        False
    ] * 15
    assert by_id[1].line_scores[1] > 0.5 > by_id[1].line_scores[-2]


def test_scores_match_python_reference(spark, sample_docs, odd_docs):
    rng = np.random.default_rng(1)
    model = LineChainModel(rng.normal(size=43), rng.normal(size=(2, 2)))
    texts = [text for _, text in sample_docs[:200] + odd_docs] + [
        "a a a\na a\n\na",
        "x y",
    ]
    scored = score_quality(spark.createDataFrame(zip(texts), "text string"), model)
    for row in scored.collect():
        assert row.score == pytest.approx(
            brute_force.compute_quality_score(row.text, *vars(model).values())
        )


def test_trains_on_long_documents_and_raises_above_max_lines(spark, prose):
    texts = ["\n".join(prose(8) for _ in range(400)) for _ in range(8)]
    # Deliberately corrupt half of the documents to create low-quality examples.
    rows = [
        (n, text if n % 2 else text.replace(" ", " $$ "))
        for n, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    scored = score_quality(docs, train_quality_model(docs, labels)).collect()
    assert all(abs(row.score - row.doc_id % 2) < 0.2 for row in scored)
    with pytest.raises(InputError, match="over 399 lines"):
        train_quality_model(docs, labels, max_lines=399)


def test_applies_learned_rules_in_order(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rules = learn_quality_rules(docs, training_labels(spark, folder))
    rows = apply_quality_rules(docs, rules).collect()
    ratios = [
        {name: row[a] / max(row[b], 1) for name, (a, b) in RATIOS.items()}
        for row in rows
    ]
    violations = [
        [str(rule) for rule in rules if rule.holds(doc_ratios)] for doc_ratios in ratios
    ]
    assert [row.kept for row in rows] == [
        not (r.base_failed or v) for r, v in zip(rows, violations)
    ]
    reasons = [
        (row.rejected_by, v[0])
        for row, v in zip(rows, violations)
        if v and not row.base_failed
    ]
    assert reasons and all(actual == expected for actual, expected in reasons)


def test_empty_training_set_rejects_nothing(spark, with_clashing_columns, prose):
    empty_df = with_clashing_columns([])
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    model = train_quality_model(empty_df, labels)
    rules = learn_quality_rules(empty_df, labels)
    assert (
        score_quality(empty_df, model).collect()
        == apply_quality_rules(empty_df, rules).collect()
        == []
    )
    docs = with_clashing_columns([(1, f"{prose(60)}\nb\nc")])
    assert score_quality(docs, model).first().score == 0.5
    assert apply_quality_rules(docs, rules).first().kept


def test_rule_verdicts_on_sample_data(
    spark, folder, sample_docs, held_out_labels, capsys
):
    verdicts = quality_rule_verdicts(spark, folder)
    rows = {row[0]: row for row in rows_of(verdicts)}
    assert all(
        rows[doc_id][1:7] == brute_force.compute_text_stats(text)
        for doc_id, text in sample_docs
    )
    assert not any(row[6] and row[7] for row in rows.values())
    is_correct = [
        rows[doc_id][7] == label
        for doc_id, label in held_out_labels.items()
        if not rows[doc_id][6]
    ]
    assert np.mean(is_correct) >= 0.98
    verdicts.explain()
    assert "Python" not in capsys.readouterr().out


def test_rule_verdicts_on_edge_case_documents(
    with_clashing_columns, collect_intact, odd_docs, labelled, prose
):
    examples, labels = labelled
    phrase = prose(13)
    boundary_texts = [
        prose(49),
        prose(50),
        f"{phrase} {phrase} {prose(26)}",
        f"{phrase} {phrase} {prose(25)}",
    ]
    short_texts = [
        "a a a",
        "a a a a",
        "a b c a b c d",
        "x\n \n \nx\nx \n<|>",
        "ab c d a bc d",
    ]
    texts = [*examples, *odd_docs, *enumerate(boundary_texts + short_texts)]
    docs = with_clashing_columns(texts)
    rows = collect_intact(apply_quality_rules(docs, learn_quality_rules(docs, labels)))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(texts)
    stat_cols = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    assert all(
        tuple(row[name] for name in stat_cols)
        == brute_force.compute_text_stats(row.text)
        for row in rows
    )
    kept_by_id = {row.doc_id: row.kept for row in rows}
    assert [kept_by_id[doc_id] for doc_id, _ in examples] == [True] * 40 + [False] * 15
    assert [kept_by_id[doc_id] for doc_id in range(4)] == [False, True, True, False]


def test_sequential_covering_recovers_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    train_data, test_data = (dict(zip("abcd", rng.random((4, 4000)))) for _ in range(2))

    def true_labels(features):
        return (features["a"] > 0.8) | ((features["b"] <= 0.3) & (features["c"] > 0.6))

    rules = learn_rules(train_data, true_labels(train_data) ^ (rng.random(4000) < 0.03))
    assert [{cond.statistic for cond in rule.tests} for rule in rules[:2]] == [
        {"a"},
        {"b", "c"},
    ]
    assert (
        np.mean(
            np.any([rule.holds(test_data) for rule in rules], axis=0)
            == true_labels(test_data)
        )
        > 0.99
    )
    df = spark.createDataFrame(
        [(0.9, 0.1, 0.9, 0.5), (0.1, 0.1, 0.9, 0.5)], list("abcd")
    )
    matched = df.select(
        first_matching_rule(rules, {name: F.col(name) for name in "abcd"})
    )
    assert rows_of(matched) == [(str(rules[0]),), (str(rules[1]),)]
