"""Test joins, ranking and reshaping against plain Python, covering hot keys, ties and nulls."""

import random
from collections import defaultdict
from math import inf, isnan, nan
from statistics import median

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from workhorizon.operators import joins, linked, ranking, reshape, series
from workhorizon.operators.components import connected_components
from workhorizon.operators.profile import drop_constant
from workhorizon.operators.selection import exact_median


def known(value):
    return value is not None and not isnan(value)


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    choices = [*map(float, range(-3, 12)), inf, nan, None]
    return {
        "hot": [7.0] * 300 + rng.choices(choices, k=200),
        None: rng.choices(choices, k=60),
        "": [1.0, None, nan],
        "blank": [None, None],
    }


@pytest.fixture(scope="module")
def table(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, "key string, value double")


def test_rows_are_numbered_consecutively_with_missing_values_last(
    table, groups, either_join
):
    expected = []
    for key, values in groups.items():
        ordered = sorted(filter(known, values), reverse=True)
        ordered += [None] * (len(values) - len(ordered))
        expected += [
            (key, value, row_num, len(values))
            for row_num, value in enumerate(ordered, 1)
        ]
    numbered = ranking.number_rows(table, ["key"], ["-value"], "place", size="size")
    assert_rows_equal(
        numbered.selectExpr("key", "nanvl(value, NULL)", "place", "size"), expected
    )


def test_rows_are_numbered_globally_without_partition_keys(spark, either_join):
    numbered = ranking.number_rows(spark.range(1000), [], ["-id"], "place")
    assert_rows_equal(numbered, [(value, 1000 - value) for value in range(1000)])


@pytest.mark.parametrize("count", [2, 100])
def test_top_n_keeps_ties_and_all_rows_of_small_groups(
    table, groups, count, either_join
):
    def count_ranked_above(value, others):
        return sum(
            known(other) and (not known(value) or other > value) for other in others
        )

    rows = [(key, value) for key, values in groups.items() for value in values]
    expected = [
        (key, value)
        for key, value in rows
        if count_ranked_above(value, groups[key]) < count
    ]
    assert_rows_equal(ranking.top_with_ties(table, ["key"], "value", count), expected)


def test_exact_median(table, groups, either_join):
    valid_values = {key: list(filter(known, values)) for key, values in groups.items()}
    expected = [
        (key, median(values) if values else None)
        for key, values in valid_values.items()
    ]
    assert_rows_equal(exact_median(table, ["key"], "value", "middle"), expected)


def test_full_join_keeps_all_row_pairs_for_hot_keys(spark, either_join, monkeypatch):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 300)
    row_counts = {
        ("hot", "both"): (40, 25),
        ("hot", None): (50, 1),
        (None, "hot"): (0, 30),
        ("only", "left"): (30, 0),
        (None, None): (2, 3),
        ("", ""): (0, 1),
    }
    left = [
        (*key, n % 7 or None)
        for key, (count, _) in row_counts.items()
        for n in range(count)
    ]
    right = [
        (*key, n % 2) for key, (_, count) in row_counts.items() for n in range(count)
    ]
    expected = [(*a, b[2], True, True) for a in left for b in right if a[:2] == b[:2]]
    expected += [(*a, None, True, False) for a in left if not row_counts[a[:2]][1]]
    expected += [
        (*b[:2], None, b[2], False, True) for b in right if not row_counts[b[:2]][0]
    ]
    joined = joins.join_on_shared_columns(
        spark.createDataFrame(left, "j string, k string, a int"),
        spark.createDataFrame(right, "j string, k string, b int"),
    )
    assert_rows_equal(
        joined.select("j", "k", "a", "b", "in_left", "in_right"), expected
    )


def test_connected_components_of_chain_star_and_pair(spark, either_join):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(120)]
    star = [("s", f"s{n}") for n in range(200)]
    edges = spark.createDataFrame(
        [*chain, *star, ("p1", "p2"), ("p2", "p1")], "a string, b string"
    )
    members = defaultdict(list)
    for node, component in connected_components(edges).collect():
        members[component].append(node[0])
    assert sorted(members.values()) == [["c"] * 121, ["p"] * 2, ["s"] * 201]


def test_linked_filter_intersects_keys_matched_by_each_filter(spark, either_join):
    source = spark.createDataFrame(
        [("a", "red", "S"), ("a", "blue", "L"), ("b", "red", "S"), (None, "red", "L")],
        "key string, colour string, size string",
    )
    target = spark.createDataFrame(
        [("a",), ("a",), ("b",), ("c",), (None,)], "key string"
    )

    def get_matching_keys(**filters):
        rows = linked.linked_filter(target, source, ["key"], filters).collect()
        return sorted(row.key for row in rows)

    assert get_matching_keys() == ["a", "a", "b"]
    assert get_matching_keys(colour="red", size="L") == ["a", "a"]
    assert get_matching_keys(key="c") == []


def test_drop_constant_treats_null_as_distinct_value(spark):
    schema = "same string, blank string, `mixed.in` string, needed string"
    df = spark.createDataFrame([("a", None, "a", "a"), ("a", None, None, "a")], schema)
    trimmed, profiles = drop_constant(df, keep=["needed"])
    assert trimmed.columns == ["mixed.in", "needed"]
    assert [profile.is_constant for profile in profiles] == [True, True, False, True]
    assert trimmed.count() == 2


def test_cleaned_names_are_unique_and_year_columns_are_detected(spark):
    headers = ["Note", "note", "note_2", "2031", "Y2030", "20300", "Job Openings"]
    cleaned = reshape.clean_names(
        spark.range(1).select(*(F.lit(1).alias(h) for h in headers))
    )
    assert (
        cleaned.columns == "note note_2 note_2_2 2031 y2030 x20300 job_openings".split()
    )
    assert list(reshape.year_columns(cleaned).items()) == [
        (2030, "y2030"),
        (2031, "2031"),
    ]
    assert reshape.columns_matching(cleaned, "OPEN") == ["job_openings"]


cell_values = st.none() | st.floats(-1e9, 1e9)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.dictionaries(
        st.none() | st.text("ab&", max_size=2), st.tuples(cell_values, cell_values)
    )
)
def test_unpivot_pivot_round_trip(spark, values_by_key):
    rows = [(key, *pair) for key, pair in values_by_key.items()]
    labels = {"a": "First measure", "b": "Second.measure"}
    wide = spark.createDataFrame(rows, "key string, a double, b double")
    unpivoted = reshape.unpivot_labelled(wide, labels, "name", "y2030")
    pivoted = reshape.pivot_years(unpivoted, ["key"], labels, "name")
    restored = reshape.explode_years(pivoted, [2030], *labels)
    assert_rows_equal(
        restored, [(key, False, 2030, *pair) for key, pair in values_by_key.items()]
    )


@pytest.fixture
def points(spark):
    rows = [("a", 1.0, None, 4.0), ("a", 1.0, None, None), ("b", None, None, None)]
    sheet = spark.createDataFrame(
        rows, "key string, y2031 double, y2030 double, y2029 double"
    )
    return series.series_points(sheet, ["key"])


def test_udf_receives_reported_years_in_order(points):
    def last_year_plus_value(years, values):
        return years[-1] + values[-1] if len(years) else None

    results = points.select("key", series.apply_to_points(last_year_plus_value))
    assert_rows_equal(results, [("a", 2033.0), ("b", None)])


@pytest.mark.parametrize("result", ["7", [1.0], True])
def test_udf_raises_on_invalid_return_type(points, result):
    with pytest.raises(PythonException, match="must return one number or None"):
        points.select(series.apply_to_points(lambda years, values: result)).collect()
