import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import assert_rows_equal
from workhorizon.llm.batches import split_words
from workhorizon.llm.columns import wrap_rows
from workhorizon.llm.queries import repeated_passages
from workhorizon.llm.substring_dedup import factorize, remove_repeated_passages
from workhorizon.llm.substring_index import with_references

SMALL_VOCAB_TEXTS = st.lists(st.sampled_from("ab"), max_size=40).map(" ".join)


@pytest.fixture
def compare(with_clashing_columns, collect_intact):
    def run_and_compare(docs, window, **kwargs):
        rows = collect_intact(
            remove_repeated_passages(with_clashing_columns(docs), window, **kwargs)
        )
        actual = Counter(
            (row.doc_id, row.n_words, row.n_removed, row.kept_text) for row in rows
        )
        assert actual == Counter(brute_force.remove_duplicate_substrings(docs, window))
        return {row.doc_id: row for row in rows}

    return run_and_compare


def test_matches_brute_force_on_sample_data(spark, folder, sample_docs):
    expected = [
        (*row[:3], brute_force.sha256(row[3]))
        for row in brute_force.remove_duplicate_substrings(sample_docs)
    ]
    assert_rows_equal(repeated_passages(spark, folder), expected)


@settings(deadline=None, max_examples=300)
@given(
    SMALL_VOCAB_TEXTS,
    st.lists(SMALL_VOCAB_TEXTS, min_size=1, max_size=3),
    st.integers(1, 7),
)
def test_factors_cover_exactly_the_repeated_windows(text, blocks, window):
    factors = factorize(
        split_words(pa.array([text])).values, split_words(pa.array(blocks)), window
    )
    ref_ngrams = {
        ngram
        for block in blocks
        for ngram in brute_force.sliding_windows(block.split(), window)
    }
    starts = [
        pos
        for pos, ngram in enumerate(brute_force.sliding_windows(text.split(), window))
        if ngram in ref_ngrams
    ]
    covered = {pos for start, end in factors for pos in range(start, end)}
    assert covered == {pos + offset for pos in starts for offset in range(window)}


def test_edge_case_documents(compare, odd_docs, prose):
    words = odd_docs[4][1].split()

    def get_passage(start, length):
        return " ".join(words[start : start + length])

    docs = odd_docs + [
        (200, f"{prose(3)} {get_passage(240, 49)} {prose(3)}"),
        (201, f"{prose(3)} {get_passage(59_950, 50)} {prose(3)}"),
        (202, get_passage(1000, 3000)),
        (203, "so " * 2000),
        (204, "so " * 2000),
        (205, "and so " * 40 + "so " * 60),
    ]
    rows = compare(docs, 50)
    spans = [
        [tuple(span) for span in rows[doc_id].duplicate_spans]
        for doc_id in range(200, 204)
    ]
    assert spans == [[], [(3, 53)], [(0, 3000)], []]


@pytest.mark.parametrize(("window", "broadcast_limit"), [(9, "10m"), (14, "-1")])
def test_densely_overlapping_texts(compare, configure, window, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(window)
    docs = [
        (rng.randrange(150), " ".join(rng.choices("ab", k=rng.randrange(60))))
        for _ in range(200)
    ]
    compare(docs, window, block_words=8)


def test_reference_count_is_bounded_for_passage_in_all_documents(
    with_clashing_columns, prose
):
    passage = prose(80)
    docs = with_clashing_columns(
        [(n, f"{prose(20)} <{n} {passage} {n}> {prose(20)}") for n in range(600)]
    )
    sizes = (
        with_references(wrap_rows(docs), 50).groupBy(F.array_size("references")).count()
    )
    assert_rows_equal(sizes, [(4, 599), (None, 1)])


def test_reference_size_is_bounded_with_many_source_documents(
    with_clashing_columns, prose
):
    words = prose(2049).split()
    sources = [
        (n, f"{prose(30)} {' '.join(words[n : n + 50])} {prose(30)}")
        for n in range(2000)
    ]
    docs = with_clashing_columns([*sources, (2000, " ".join(words))])
    (result,) = with_references(wrap_rows(docs), 50).dropna().collect()
    assert sum(len(block.words) for block in result.references) < 3 * len(
        result.row.text
    )


def test_factorize_returns_longest_match():
    blocks = split_words(pa.array(["a b c x", "a b c d e f x", "a b c d"]))
    assert list(factorize(pa.array("a b c d e f g".split()), blocks, 3)) == [(0, 6)]


def test_empty_table(compare):
    compare([], 50)
