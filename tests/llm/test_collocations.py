"""Phrase mining against counting every phrase. The texts are made up for the test."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.support import assert_rows_equal
from workhorizon.execution import materialize
from workhorizon.llm import frequent_phrases as mining
from workhorizon.llm import phrase_windows
from workhorizon.llm.collocations import (
    get_top_collocations,
    mine_collocations,
    score_collocations,
)
from workhorizon.llm.queries import language_collocations

RANKED_COLUMNS = (
    "group rank phrase count left_count right_count group_words score".split()
)


def expected_frequent_phrases(docs, min_count, max_words=4):
    counts = brute_force.count_phrases(docs, max_words).items()
    return [
        (group, " ".join(phrase), n) for (group, phrase), n in counts if n >= min_count
    ]


@pytest.fixture
def chatter():
    """Return a text generator whose vocabulary is small enough that phrases of every length repeat."""
    rng = random.Random(2)
    tokens = ["a", "B", "É", "é", "c\x1fd", "😀", "e,", "f.", "\n", "\t", "g\xa0h", ";"]
    return lambda count: " ".join(
        rng.choices(tokens, range(len(tokens), 0, -1), k=count)
    )


def test_sample_corpus_matches_brute_force(spark, folder, table_rows):
    expected = brute_force.rank_collocations(table_rows("documents", "lang", "text"))
    assert_rows_equal(language_collocations(spark, folder), expected)


def test_handles_edge_case_rows_and_ties_at_top_k_cutoff(
    odd_docs, chatter, with_clashing_columns, either_join
):
    tied_text = (
        "; ".join(f"{word}1 {word}2" for word in ("z", "\uffff", "😀", "é", "Q")) + "\r"
    )
    docs = [(None, text) for _, text in odd_docs] + [
        (None, chatter(9000)),
        ("few", "a b"),
    ]
    docs += [("tied", tied_text)] * 5 + [("overlap", "la " * 9)]
    result_df = mine_collocations(
        with_clashing_columns(docs, "lang string, text string"), "lang", 5
    )
    assert_rows_equal(
        get_top_collocations(result_df, 4).select(*RANKED_COLUMNS),
        brute_force.rank_collocations(docs, 5, 4),
    )


@pytest.mark.parametrize(
    ("shards", "bucket_bytes"), [(1, 1 << 20), (4, 500), (40, 100)]
)
def test_counts_are_independent_of_sharding_and_bucket_size(
    spark, chatter, monkeypatch, shards, bucket_bytes
):
    monkeypatch.setattr(mining, "SAMPLED_SHARE", 0.3)
    docs = [("x" if i % 4 else "y", chatter(i)) for i in range(150)]
    docs_df = spark.createDataFrame(docs, "lang string, text string")
    result_df = mining.find_frequent_phrases(
        docs_df, "lang", 12, 5, shards, bucket_bytes
    )
    assert_rows_equal(result_df, expected_frequent_phrases(docs, 12, 5))


def test_shards_prune_candidates_and_both_passes_share_one_shuffle(
    spark, chatter, monkeypatch, capsys
):
    docs = [("x", chatter(60)) for _ in range(300)]
    candidate_dfs = []
    original_fn = mining.local_candidates
    monkeypatch.setattr(
        mining,
        "local_candidates",
        lambda df: candidate_dfs.append(original_fn(df)) or candidate_dfs[0],
    )
    docs_df = materialize(spark.createDataFrame(docs, "lang string, text string"))
    result_df = mining.find_frequent_phrases(docs_df, "lang", 30, 4)
    frequent_count = len(result_df.collect())
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
    assert (
        frequent_count
        < candidate_dfs[0].count()
        < len(expected_frequent_phrases(docs, 1)) / 5
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abA é\t.\n\x00", max_size=60), min_size=1, max_size=5),
    st.randoms(),
)
def test_each_occurrence_is_counted_once_for_any_hot_prefixes(texts, rng):
    words = phrase_windows.split_clauses(pa.array(texts))
    hashes = np.unique(phrase_windows.hash_prefixes(words, 4))
    hot_prefixes = hashes[[rng.random() < 0.7 for _ in hashes]]
    actual = []
    for _, block in phrase_windows.build_window_blocks(
        words, 4, hot_prefixes, buckets=3
    ):
        phrases, counts = phrase_windows.count_prefixes(
            pa.array([block]), lambda _, n: n >= 2
        )
        actual += [
            (0, phrase.decode(), n) for phrase, n in zip(phrases.to_pylist(), counts)
        ]
    assert sorted(actual) == sorted(
        expected_frequent_phrases([(0, text) for text in texts], 2)
    )


def test_hot_bigram_prefix_does_not_skew_buckets(spark, prose):
    texts = [prose(40).replace(" ", " of the ") for _ in range(1500)]
    docs_df = spark.createDataFrame([(text,) for text in texts], "text string")
    hot_prefixes = mining._find_hot_prefixes(docs_df, 4, bytes_per_bucket=50_000).value
    blocks = phrase_windows.build_window_blocks(
        phrase_windows.split_clauses(pa.array(texts)), 4, hot_prefixes, 16
    )
    sizes = Counter({bucket: len(block) for bucket, block in blocks})
    assert len(hot_prefixes) < 10 and max(sizes.values()) < 1.3 * sizes.total() / 16


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    scale = 10**18
    counts = {"": 9 * scale, "a": 3 * scale + 1, "b": 3 * scale, "c": 3 * scale + 2}
    counts |= {"a b": scale + scale // 4, "b c": scale + scale // 4 + 1, "a b c": scale}
    rows = [("x", *entry) for entry in counts.items()]
    counts_df = materialize(
        spark.createDataFrame(rows, "group string, phrase string, count bigint")
    )
    assert_rows_equal(
        score_collocations(counts_df).select(
            "phrase", "left_count", "right_count", "score"
        ),
        [
            ("a b c", counts["a"], counts["b c"], 470_588),
            ("b c", 3 * scale, counts["c"], 416_666),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    result_df = mine_collocations(
        spark.createDataFrame([], "lang string, text string"), "lang"
    )
    assert get_top_collocations(result_df, 10).collect() == []
