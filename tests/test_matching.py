"""Similarity joins, checked against brute-force pairwise comparison."""

import random
from itertools import product

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_rows_equal, connect_duckdb, get_data_dir, rows_of
from workhorizon.operators import neighbours
from workhorizon.operators.blocking import distinct_texts
from workhorizon.operators.fuzzy import fuzzy_match_keys, fuzzy_join
from workhorizon.operators.neighbours import nearest_neighbours
from workhorizon.operators.trigrams import similar_pairs, trigram_candidates
from workhorizon.plans.analysis.regions import similar_areas
from workhorizon.plans.forecast.sql import OCCUPATION_EMPLOYMENT
from workhorizon.plans.industries import sql
from workhorizon.plans.industries.spellings import suggest_industry_matches


def names(spark, values, column):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def add_random_typo(name, rng):
    """Simulate a typo with one random insertion, deletion, substitution or transposition."""
    position = rng.randrange(len(name) + 1)
    head = name[:position]
    tail = name[position:]
    char = rng.choice("abé😀 ")
    return head + rng.choice(
        [char + tail, tail[1:], char + tail[1:], tail[1::-1] + tail[2:]]
    )


def assert_finds_all_close_pairs(spark, left, right, **options):
    pairs = (
        (a, b) for a, b in product(set(left), set(right)) if abs(len(a) - len(b)) <= 2
    )
    distances = [(a, b, brute_force.edit_distance(a, b)) for a, b in pairs]
    actual_df = fuzzy_match_keys(
        names(spark, left, "a"), names(spark, right, "b"), "a", "b", **options
    )
    assert_rows_equal(actual_df, [pair for pair in distances if pair[2] <= 2])


@pytest.mark.parametrize("crowd", [0, 10_000])
def test_fuzzy_match_on_all_short_strings(spark, crowd):
    texts = [
        "".join(chars) for length in range(8) for chars in product("a😀", repeat=length)
    ]
    assert_finds_all_close_pairs(spark, texts, texts, crowd=crowd)


@pytest.mark.parametrize("crowd", [0, 10_000])
def test_fuzzy_match_handles_edits_at_any_position(spark, crowd):
    rng = random.Random(3)
    right = [
        "".join(rng.choices("abcdefg é", k=length))
        for length in [*range(5, 52, 3), 64, 101]
    ]
    two_typos = [
        add_random_typo(add_random_typo(name, rng), rng)
        for name in right
        for _ in range(120)
    ]
    three_typos = [add_random_typo(name, rng) for name in two_typos[::10]]
    assert_finds_all_close_pairs(spark, two_typos + three_typos, right, crowd=crowd)


def test_fuzzy_match_handles_names_with_common_prefix(spark, either_join):
    rng = random.Random(4)
    texts = [
        f"Other services {''.join(rng.choices('abcdefgh', k=4))}" for _ in range(300)
    ]
    assert_finds_all_close_pairs(spark, texts[:170], texts[130:], crowd=8)


def test_fuzzy_join_keeps_all_matches_and_unmatched_rows_from_both_sides(spark):
    left = ["mining", "Retial trdae", "Farm", "Farm", "MINING", "Oil & gas", "ca", None]
    right = ["Mining", "Retail trade", "Farms", "Firms", "Oil and gas", "abc", None]
    joined_df = fuzzy_join(names(spark, left, "a"), names(spark, right, "b"), "a", "b")
    assert_rows_equal(
        joined_df,
        [("mining", "Mining", 1), ("Retial trdae", "Retail trade", 2)]
        + [("Farm", "Farms", 1), ("Farm", "Firms", 2)] * 2
        + [(name, None, None) for name in left[4:]]
        + [(None, name, None) for name in right[4:]],
    )


def test_fuzzy_match_only_pairs_rows_in_same_scope(spark):
    left_df = spark.createDataFrame([(1, "Farm"), (2, "Farm")], "release int, a string")
    right_df = spark.createDataFrame(
        [(1, "Farms"), (3, "Farm")], "release int, b string"
    )
    assert_rows_equal(
        fuzzy_match_keys(left_df, right_df, "a", "b", ["release"]),
        [(1, "Farm", "Farms", 1)],
    )


def assert_recall(actual_df, expected):
    pairs = rows_of(actual_df)
    assert len(set(pairs)) == len(pairs) >= int(0.95 * len(expected)) > 0
    assert all(expected[a, b] == pytest.approx(score) for a, b, score in pairs)


@pytest.mark.parametrize("crowd", [0, 10_000])
def test_similar_pairs_recall_on_edge_case_names(spark, crowd):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé😀\n", k=7)) for _ in range(25)]
    right = [" and ".join(rng.sample(words, 3)) for _ in range(150)] + ["AND", "ab", ""]
    left = [
        add_random_typo(name.upper(), rng).replace("AND", "&") for name in right
    ] + ["&", "AB"]
    texts_df = distinct_texts(
        names(spark, [*left, None], "text"), names(spark, right, "text")
    )
    assert_recall(
        similar_pairs(texts_df, crowd), brute_force.similar_pairs(left, right)
    )


def test_common_prefix_does_not_make_every_pair_a_candidate(spark):
    rng = random.Random(6)
    texts = [
        f"Other business services n.e.c. {rng.randbytes(5).hex()}" for _ in range(2000)
    ]
    texts_df = distinct_texts(names(spark, texts, "text"), names(spark, texts, "text"))
    # Pairwise similarity is about 0.6, so LSH banding alone would make 75% of pairs candidates.
    assert len(texts) <= trigram_candidates(texts_df).count() <= 0.05 * len(texts) ** 2


def test_industry_suggestion_recall_on_sample_forecast(spark):
    folder = get_data_dir("sf0.01")
    with connect_duckdb(folder) as conn:
        observed_names, official_names = (
            {name for (name,) in conn.execute(query).fetchall()}
            for query in (sql.SPELLINGS, sql.OFFICIAL_NAMES)
        )
    expected = brute_force.similar_pairs(
        observed_names - official_names, official_names
    )
    assert_recall(suggest_industry_matches(spark, folder), expected)


def assert_ann_accuracy(actual_df, vectors, k=5):
    index_by_key = {key: index for index, key in enumerate(vectors)}
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    k = min(k, len(index_by_key) - 1)
    pairs = [
        (index_by_key[key], index_by_key[neighbour], score)
        for key, neighbour, score in rows_of(actual_df)
    ]
    assert sorted(a for a, _, _ in set(pairs)) == sorted(
        list(index_by_key.values()) * k
    )
    assert all(similarities[a, b] == pytest.approx(score) for a, b, score in pairs)
    top_k_thresholds = np.sort(similarities, axis=1)[:, -k]
    assert sum(
        score >= top_k_thresholds[a] - 1e-12 for a, _, score in pairs
    ) >= 0.9 * len(pairs)


@pytest.mark.parametrize("size", [1, 3, 1500])
def test_nearest_neighbours_with_random_and_duplicate_vectors(spark, size):
    points = np.random.default_rng(6).gamma(2.0, size=(size, 20))
    points[: size // 3] = points[0]
    vectors = {f"area {index}": point for index, point in enumerate(points)}
    rows = [(key, point.tolist()) for key, point in vectors.items()]
    profiles_df = spark.createDataFrame(rows, "area string, mix array<double>")
    assert_ann_accuracy(
        nearest_neighbours(profiles_df, "area", "mix", 5, cell_size=25), vectors
    )


def test_nearest_neighbour_comparisons_scale_subquadratically(spark, monkeypatch):
    original_cells_of = neighbours.cells_of
    cell_size = 16
    comparisons = {}

    def cells_of_spy(points, orderings, size):
        comparisons[points.count()] = points.count() * orderings.stop * size
        return original_cells_of(points, orderings, size)

    monkeypatch.setattr(neighbours, "cells_of", cells_of_spy)
    rng = np.random.default_rng(3)
    for size in (2000, 20_000):
        points = rng.dirichlet([2] * 3, size) @ rng.gamma(2.0, size=(3, 20))
        profiles_df = spark.createDataFrame(
            list(enumerate(points.tolist())), "area int, mix array<double>"
        )
        string_keyed_df = profiles_df.selectExpr("string(area) AS area", "mix")
        actual = rows_of(
            nearest_neighbours(string_keyed_df, "area", "mix", 5, cell_size)
        )
        unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
        top_k_thresholds = [
            np.partition(unit_vectors @ vector, -6)[-6] for vector in unit_vectors
        ]
        assert len(actual) == 5 * size
        assert (
            np.mean(
                [
                    score >= top_k_thresholds[int(area)] - 1e-12
                    for area, _, score in actual
                ]
            )
            >= 0.9
        )
    assert comparisons[20_000] <= 20 * comparisons[2000]


def test_similar_areas_on_sample_and_edge_case_data(spark, awkward_folder):
    for folder in (get_data_dir("sf0.1"), awkward_folder):
        with connect_duckdb(folder) as conn:
            rows = conn.execute(
                f"""SELECT area, broad || teer AS mix, sum(y2024) FROM {OCCUPATION_EMPLOYMENT}
                WHERE y2024 > 0 AND area <> 'Orvandia' AND mix IS NOT NULL GROUP BY ALL"""
            ).fetchall()
        categories = sorted({category for _, category, _ in rows})
        vectors = {area: np.zeros(len(categories)) for area, _, _ in rows}
        for area, category, employment in rows:
            vectors[area][categories.index(category)] = employment
        assert_ann_accuracy(similar_areas(spark, folder), vectors)
