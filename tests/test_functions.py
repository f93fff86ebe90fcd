"""Column expressions, tested on edge cases that a naive Spark implementation would mishandle."""

from itertools import product
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows_equal
from workhorizon.functions import aggregates, formats, growth, text
from workhorizon.functions.distance import alignment_distance


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (*args, expected) tuples."""

    def assert_cases(function, types, cases):
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(types.split())
        )
        df = spark.createDataFrame([case[:-1] for case in cases], schema)
        assert_rows_equal(df.select("*", function(*df.columns)), cases)

    return assert_cases


def test_sum_variants_handle_missing_values_differently(spark):
    groups = {
        "whole": [1.0, 2.0],
        "gap": [1.0, None],
        "blank": [None],
        "odd": [1.0, nan, inf],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    sum_funcs = (
        aggregates.sum_strict,
        aggregates.sum_skip_missing,
        aggregates.sum_finite,
    )
    df = spark.createDataFrame(rows, "key string, value double")
    assert_rows_equal(
        df.groupBy("key").agg(*(sum_func("value") for sum_func in sum_funcs)),
        [
            ("whole", 3, 3, 3),
            ("gap", None, 1, 1),
            ("blank", None, 0, 0),
            ("odd", None, inf, 1),
        ],
    )


def test_nan_is_not_positive(check):
    cases = [(1.0, True), (inf, True), (0.0, False), (nan, False), (None, None)]
    check(aggregates.is_positive, "double", cases)


def test_division_never_raises(check):
    cases = [(6.0, 3.0, 2.0), (1.0, 0.0, inf), (-1.0, 0.0, -inf), (0.0, 0.0, nan)]
    check(
        growth.ieee_divide,
        "double double",
        [*cases, (None, 0.0, None), (1.0, None, None)],
    )


def test_compound_growth(check):
    cases = [
        (100.0, 121.0, 2, 0.1),
        (-100.0, -121.0, 2, 0.1),
        (0.0, 5.0, 2, inf),
        (0.0, 0.0, 2, nan),
        (0.0, -5.0, 2, nan),
        (5.0, 0.0, 2, -1.0),
        (-5.0, 0.0, 2, -1.0),
        (5.0, -5.0, 2, nan),
        (5.0, -5.0, 1, -2.0),
        (0.0, -5.0, 1, -inf),
        (5.0, 5.0, 0, 0.0),
        (0.0, 0.0, 0, nan),
        (None, 5.0, 2, None),
        (0.0, None, 2, None),
    ]
    check(growth.compound_growth, "double double int", cases)


def test_format_count_rounds_half_to_even(check):
    cases = [
        (1234.5, "1,234"),
        (1235.5, "1,236"),
        (-0.4, "0"),
        (-1234567.0, "-1,234,567"),
    ]
    check(
        formats.format_count,
        "double",
        [*cases, (None, "NA"), (nan, "NA"), (-inf, "-Inf")],
    )


def test_format_percent(check):
    cases = [
        (-0.0287, "-2.9%"),
        (-0.0004, "0.0%"),
        (-0.005, "-0.5%"),
        (12.345, "1234.5%"),
    ]
    check(
        formats.format_percent,
        "double",
        [*cases, (inf, "Inf"), (nan, "NA"), (None, "NA")],
    )


def test_caption_and_tooltip_formatting(check):
    component = (None, "Expansion Demand", None, 2500.5)
    caption = "NA\n Job Openings: 2,500\nExpansion Demand: NA"
    check(
        formats.component_caption,
        "string string double double",
        [(*component, caption)],
    )
    check(
        lambda name, value: formats.format_measure_tooltip(
            name, "net_new_jobs", F.col(value)
        ),
        "string string",
        [("Cooks", "12", "Cooks\nNet New Jobs = 12")],
    )


def test_label_and_code_helpers(check):
    check(text.spell_ampersands, "string", [("A&B & C", "AandB and C"), (None, None)])
    check(text.unite, "string string", [("a", "b", "a: b"), (None, None, "NA: NA")])
    check(
        lambda code: text.extract_code_digit(code, 2),
        "string",
        [("#65100", "5"), ("#T", "")],
    )
    check(
        text.number_as_text,
        "double",
        [(2024.0, "2024"), (2.5, "2.5"), (1e30, "1.0E30")],
    )
    check(text.trimmed, "string", [("\t a\n ", "a\n"), (" \t", None)])
    flag_cases = [(True, "yes"), (False, "no"), (None, None)]
    check(lambda flag: text.if_else(F.col(flag), "yes", "no"), "boolean", flag_cases)


def test_snake_case_is_consistent_for_column_values_and_names(check):
    cases = [
        ("Geographic Area", "geographic_area"),
        ("GeographicArea", "geographic_area"),
        ("NOC", "noc"),
        ("Run #", "run_number"),
        ("%Part-time", "percent_part_time"),
        ("10-year flag", "x10_year_flag"),
        ("ScénarioÉté", "scenario_ete"),
        ("Scénario", "scenario"),
        ('Worker’s "pay"', "workers_pay"),
        ("(職業)", "x"),
        ("a_\n", "a"),
    ]
    check(text.snake_case, "string", cases)
    assert [(raw, text.snake_case_name(raw)) for raw, _ in cases] == cases


def test_alignment_distance_matches_brute_force_on_all_short_strings(check):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("aé😀", repeat=length)
    ]
    distances = (
        (a, b, brute_force.edit_distance(a, b)) for a, b in product(texts, texts)
    )
    cases = [
        (a, b, distance if distance <= 2 else None) for a, b, distance in distances
    ]
    check(alignment_distance, "string string", [*cases, (None, "a", None)])
