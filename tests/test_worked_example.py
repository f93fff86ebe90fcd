"""Tests using a three-year forecast small enough to verify by hand."""

from math import inf

import pytest

from tests.builders import EXPANSION, OPENINGS, REPLACEMENT
from tests.support import assert_rows_equal
from workhorizon.plans.dashboard.pages import (
    INDUSTRY_PAGE,
    OCCUPATION_PAGE,
    REGION_PAGE,
    show_page,
)
from workhorizon.plans.forecast.build import build_results
from workhorizon.plans.forecast.inputs import Forecast

NORTH = "North and Coast"
# Employment for 2024 to 2026, then expansion, replacement and openings for 2025 and 2026.
FIGURES = {
    ("#60010", "Managers", "North & Coast"): (
        (100, 110, 121),
        (10, 11),
        (3, 4),
        (13, 15),
    ),
    ("#65100", "Cashiers", "North & Coast"): (
        (200, 180, 162),
        (-20, -18),
        (5, 5),
        (-15, -13),
    ),
    ("#60010", "Managers", "South"): ((50, 60, 72), (10, 12), (1, 2), (11, 14)),
    ("#65100", "Cashiers", "South"): ((0, 4, 9), (4, 5), (0, 1), (4, 6)),
    ("#60010", "Managers", "Province"): ((150, 170, 193), (20, 23), (4, 6), (24, 29)),
    ("#65100", "Cashiers", "Province"): (
        (200, 184, 171),
        (-16, -13),
        (5, 6),
        (-11, -7),
    ),
}


@pytest.fixture(scope="module")
def results(spark):
    key_cols = ["NOC", "Description", "Geographic Area"]
    demand = [
        (*key, variable, *values)
        for key, series in FIGURES.items()
        for variable, values in zip((EXPANSION, REPLACEMENT, OPENINGS), series[1:])
    ]
    employment = [(*key, *series[0]) for key, series in FIGURES.items()]
    forecast = Forecast.of(
        demand_occupation=spark.createDataFrame(
            demand, [*key_cols, "Variable", "2025", "2026"]
        ),
        employment_occupation=spark.createDataFrame(
            employment, [*key_cols, "2024", "2025", "2026"]
        ),
        noc_broad=spark.createDataFrame([(6, "Sales")], ["broad_num", "broad"]),
        noc_teer=spark.createDataFrame(
            [(0.0, "0 Lead"), (5.0, "5 Open")], ["teer_num", "teer"]
        ),
    )
    return build_results(forecast, REGION_PAGE.results + OCCUPATION_PAGE.results)


def test_group_totals_include_negative_values_and_zero_totals_are_dropped(results):
    assert_rows_equal(
        results["openings_by_broad"].select(
            "area", "component", "value", "job_openings"
        ),
        [
            ("South", EXPANSION, 31, 35),
            ("South", REPLACEMENT, 4, 35),
            ("Province", EXPANSION, 14, 35),
            ("Province", REPLACEMENT, 21, 35),
        ],
    )


def test_excludes_occupations_without_positive_openings(results):
    openings_df = results["openings_by_occupation"].select(
        "area", "description", "job_openings"
    )
    regional_rows = [
        (NORTH, "Managers", 28),
        ("South", "Managers", 25),
        ("South", "Cashiers", 10),
    ]
    assert_rows_equal(openings_df, [*regional_rows, ("Province", "Managers", 53)] * 2)


def test_largest_area_is_treated_as_total(results):
    pies = {NORTH: (300, 50), "South": (50, 300), "Province": (350, 0)}
    expected = [
        (area, n, value) for area, pie in pies.items() for n, value in enumerate(pie, 1)
    ]
    assert_rows_equal(
        results["employment_share"].select("area", "position", "value"), expected
    )


def test_growth_period_is_derived_from_year_columns(results):
    assert_rows_equal(
        results["growth_by_broad"].selectExpr("area", "round(value, 6)"),
        [(NORTH, -0.028747), ("South", 0.272792), ("Province", 0.019804)],
    )
    south_df = results["growth_by_two_digit"].filter("area = 'South'")
    assert_rows_equal(
        south_df.select("position", "two_digit", "value"),
        [(1, "Sales: 5 Open", inf), (2, "Sales: 0 Lead", 0.2)],
    )


def test_employment_is_hidden_for_groups_without_openings(results):
    filters = {"broad": "Sales", "teer": "5 Open"}
    assert show_page(OCCUPATION_PAGE, results, area=NORTH, **filters).isEmpty()
    assert_rows_equal(
        show_page(OCCUPATION_PAGE, results, area="South", **filters).select(
            "dataset", "position"
        ),
        [
            ("openings_by_occupation", 3),
            ("openings_by_occupation", 4),
            ("growth_by_occupation", 2),
        ],
    )


# "Minning" is within edit distance 2 of two canonical names, "Unlisted" has no match, and "Fishing"
# maps to two sectors. With 44 larger Crafts industries, "Smithing" and "Tanneries" tie at rank 50.
INDUSTRY_MAPPING = [
    ("Mining", "Goods"),
    ("Dining", "Food"),
    ("Fishing", "Goods"),
    ("Fishing", "Food"),
]
INDUSTRY_MAPPING += [(name, "Crafts") for name in ("Smithing", "Tanneries", "Weavers")]
SYNTHETIC_INDUSTRIES = [f"{a * 4}{b * 4}" for a in "abcd" for b in "klmnopqrstu"]
# Employment in 2024 and 2025. Openings equal 2024 employment, with 25% coming from expansion.
EMPLOYMENT_BY_INDUSTRY = {
    "Minning": (100, 150),
    "Fishing": (60, 90),
    "Unlisted": (40, 80),
    **dict.fromkeys(SYNTHETIC_INDUSTRIES, (20, 25)),
    "Smithing": (8, 8),
    "Tanneries": (8, 8),
    "Weavers": (4, 2),
}


@pytest.fixture(scope="module")
def industry_results(spark):
    key_cols = ["Industry", "Geographic Area"]
    demand_shares = {EXPANSION: 0.25, REPLACEMENT: 0.75, OPENINGS: 1.0}
    demand = [
        (name, "South", variable, share * base)
        for name, (base, _) in EMPLOYMENT_BY_INDUSTRY.items()
        for variable, share in demand_shares.items()
    ]
    employment = [
        (name, "South", *values) for name, values in EMPLOYMENT_BY_INDUSTRY.items()
    ]
    mapping = INDUSTRY_MAPPING + [(name, "Crafts") for name in SYNTHETIC_INDUSTRIES]
    forecast = Forecast.of(
        demand_industry=spark.createDataFrame(demand, [*key_cols, "Variable", "2025"]),
        employment_industry=spark.createDataFrame(
            employment, [*key_cols, "2024", "2025"]
        ),
        industry_mapping=spark.createDataFrame(
            mapping, ["industry_name", "aggregate_industry"]
        ),
    )
    return build_results(forecast, INDUSTRY_PAGE.results)


def test_sector_totals_count_every_match_and_keep_unmatched_industries(
    industry_results,
):
    sector_totals = [(None, 40), ("Food", 160), ("Goods", 160), ("Crafts", 900)]
    columns = ("position", "aggregate_industry", "value")
    assert_rows_equal(
        industry_results["employment_by_sector"].select(*columns),
        [(position, *sector) for position, sector in enumerate(sector_totals, 1)],
    )
    bars = [
        (sector, share * total)
        for sector, total in sector_totals
        for share in (0.25, 0.75)
    ]
    assert_rows_equal(
        industry_results["openings_by_sector"].select(*columns),
        [(position, *bar) for position, bar in enumerate(bars, 1)],
    )
    assert_rows_equal(
        industry_results["growth_by_sector"].select(*columns),
        [(1, "Crafts", 218 / 900), (2, "Food", 0.5), (3, "Goods", 0.5), (4, None, 1)],
    )


def test_top_industries_include_ties_at_cutoff(industry_results):
    def summarize_ranking(name):
        rows = industry_results[name].orderBy("position").collect()
        return len(rows), [
            row.industry for row in rows if row.industry not in SYNTHETIC_INDUSTRIES
        ]

    by_size = ["Smithing", "Tanneries", None, "Fishing", "Fishing", "Dining", "Mining"]
    assert summarize_ranking("top_industry_employment") == (51, by_size)
    assert summarize_ranking("top_industry_openings") == (
        102,
        [name for name in by_size for _ in range(2)],
    )
    # The growth ranking has one row per industry name, so the tied rows are 49th and 50th.
    by_growth = ["Smithing", "Tanneries", "Dining", "Fishing", "Mining", None]
    assert summarize_ranking("top_industry_growth") == (50, by_growth)
