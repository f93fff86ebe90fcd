"""Tests for forecast analyses and data quality checks against hand-calculated results."""

from math import sqrt

import pytest

from tests.builders import EXPANSION, OPENINGS, REPLACEMENT, append_rows, occupation_row
from tests.support import assert_rows_equal
from workhorizon.plans.analysis import occupations, regions, series, sheets
from workhorizon.plans.dashboard import charts, publish, selections
from workhorizon.plans.industries import spellings
from workhorizon.plans.quality import losses, reconcile

COOKS, CLERKS = "#651", "#151"
# Base-year employment and its yearly change. The total area overstates clerks' growth by 1 a year.
EMPLOYMENT_TRAJECTORIES = {
    (COOKS, "East"): (30, 3),
    (CLERKS, "East"): (10, 0),
    (COOKS, "West"): (20, 2),
    (CLERKS, "West"): (40, 0),
    (COOKS, "Orvandia"): (50, 5),
    (CLERKS, "Orvandia"): (50, 1),
}


def industry_row(name, area, employment):
    return ("#T", "All occupations", name, "Employment", area, *[employment] * 11)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    employment = [
        occupation_row(*key, [base + slope * n for n in range(11)])
        for key, (base, slope) in EMPLOYMENT_TRAJECTORIES.items()
    ]
    append_rows(input_dir, "employment_occupation", employment)
    demand = [
        occupation_row(COOKS, "East", [3] * 9 + [7], EXPANSION),
        occupation_row(COOKS, "East", [0.25] * 10, REPLACEMENT),
        occupation_row(COOKS, "East", [9, 3.75] + [3.25] * 7 + [7.25], OPENINGS),
        occupation_row(CLERKS, "West", [-0.5] * 10, EXPANSION),
        occupation_row(CLERKS, "West", [1, 3] * 5, REPLACEMENT),
        occupation_row(CLERKS, "West", [0.5, 2.5] * 5, OPENINGS),
    ]
    append_rows(input_dir, "demand_occupation", demand)
    industries = [
        industry_row("Fishnig", "East", 50),
        industry_row("Mining", "West", 50),
    ]
    append_rows(input_dir, "employment_industry", industries)
    append_rows(input_dir, "demand_industry", [])
    mapping = [
        ("Fishing", "Goods"),
        ("Fishing", "Food"),
        ("Mining", None),
        ("Dining", "Food"),
    ]
    append_rows(
        input_dir, "industry_mapping", [*mapping, ("Space travel", "Transport")]
    )
    append_rows(input_dir, "noc_broad", [("6", "Service"), ("1", "Office")])
    append_rows(input_dir, "noc_teer", [("5", "Open")])
    choices = [
        ("Eats", "Service", None),
        ("Eats", None, "Closed"),
        ("West", "Office", "Open"),
    ]
    append_rows(
        input_dir,
        "page_selections",
        [(n, "occupation", *row) for n, row in enumerate(choices)],
    )
    return str(input_dir)


def test_location_quotients(spark, folder):
    assert_rows_equal(
        regions.location_quotients(spark, folder),
        [
            ("East", COOKS, 30, 3 / 4, 0.5, 3 / 2),
            ("East", CLERKS, 10, 1 / 4, 0.5, 1 / 2),
            ("West", COOKS, 20, 1 / 3, 0.5, 2 / 3),
            ("West", CLERKS, 40, 2 / 3, 0.5, 4 / 3),
        ],
    )


def test_shift_share(spark, folder):
    # Employment in the total area grows by 60%: 100% for cooks and 20% for clerks.
    expected = [("East", 40, 30, 24, 12 - 4, -2), ("West", 60, 20, 36, 8 - 16, -8)]
    assert_rows_equal(regions.shift_share(spark, folder), expected)


def test_balancing_matches_marginal_totals_and_preserves_odds_ratio(spark, folder):
    # All four marginal targets are 50, and the odds ratio is 30 * 40 / (10 * 20) = 6.
    diagonal_value = round(50 * sqrt(6) / (1 + sqrt(6)), 3)
    balanced_df = regions.balance_regional_employment(spark, folder)
    assert_rows_equal(
        balanced_df.selectExpr("original", "round(balanced, 3)"),
        [
            (30, diagonal_value),
            (40, diagonal_value),
            (10, 50 - diagonal_value),
            (20, 50 - diagonal_value),
        ],
    )


def test_replacement_rates(spark, folder):
    office_df = occupations.replacement_rate_model(spark, folder).filter(
        "broad = 'Office'"
    )
    assert_rows_equal(office_df, [("Office", "Open", 10, 2 / 40, 1)])


def test_small_fit_error_keeps_precision_with_large_employment(spark, tmp_path):
    append_rows(
        tmp_path, "employment_occupation", [occupation_row(COOKS, "A", [2**23] * 11)]
    )
    replacements = [2**18 + 2**-9, 2**18 - 2**-9] * 5
    append_rows(
        tmp_path,
        "demand_occupation",
        [occupation_row(COOKS, "A", replacements, REPLACEMENT)],
    )
    append_rows(tmp_path, "noc_broad", [])
    append_rows(tmp_path, "noc_teer", [])
    assert_rows_equal(
        occupations.replacement_rate_model(spark, str(tmp_path)),
        [(None, None, 10, 2**-5, 2**-9)],
    )


def test_pie_shares(spark, folder):
    assert_rows_equal(
        charts.pie_shares(spark, folder)
        .filter("pie = 'openings' OR area = 'East'")
        .drop("pie"),
        [
            ("East", EXPANSION, 34, 34 / 36),
            ("East", REPLACEMENT, 2, 2 / 36),
            ("West", EXPANSION, -5, None),
            ("West", REPLACEMENT, 20, 1),
            ("East", "own", 40, 0.4),
            ("East", "other", 60, 0.6),
        ],
    )


def test_hierarchy_rollup(spark, folder):
    rollup_df = sheets.hierarchy_rollup(spark, folder).filter(
        "area = 'East' AND year = 2026"
    )
    assert_rows_equal(
        rollup_df.select("level", "broad", "teer", "employment", "blank_cells"),
        [
            ("area", None, None, 46, 0),
            ("broad", "Service", None, 36, 0),
            ("broad", "Office", None, 10, 0),
            ("teer", None, "Open", 46, 0),
            ("two_digit", "Service", "Open", 36, 0),
            ("two_digit", "Office", "Open", 10, 0),
        ],
    )


def test_total_area_reconciliation(spark, folder):
    mismatches_df = reconcile.total_area_reconciliation(spark, folder).drop(
        "description"
    )
    assert_rows_equal(
        mismatches_df, [(CLERKS, 2024 + n, 50 + n, 50, n) for n in range(1, 11)]
    )


def test_openings_identity_check_ignores_differences_within_tolerance(spark, folder):
    mismatches_df = reconcile.openings_identity_check(spark, folder).drop("description")
    assert_rows_equal(mismatches_df, [(COOKS, "East", 2025, 3, 0.25, 9, 5.75)])


def test_reconciles_expansion_with_employment_change(spark, folder):
    mismatches_df = reconcile.expansion_employment_check(spark, folder).drop(
        "description"
    )
    assert_rows_equal(mismatches_df, [(COOKS, "East", 2034, 7, 3, 4)])


def test_occupation_industry_reconciliation(spark, folder):
    assert_rows_equal(
        reconcile.occupation_industry_reconciliation(spark, folder)
        .filter("year = 2024")
        .drop("year"),
        [
            ("East", 40, 50, 10, 1 / 4),
            ("West", 60, 50, -10, -1 / 6),
            ("Orvandia", 100, None, None, None),
        ],
    )


def test_mapping_issues(spark, folder):
    assert_rows_equal(
        spellings.industry_mapping_issues(spark, folder),
        [
            ("Fishing", "several_sectors"),
            ("Mining", "no_sector"),
            ("Mining", "lookalike"),
            ("Dining", "lookalike"),
            ("Space travel", "unused"),
        ],
    )


def test_reports_invalid_selections(spark, folder):
    expected = [("area", "Eats", 2, "East"), ("teer", "Closed", 1, None)]
    assert_rows_equal(selections.unoffered_choices(spark, folder), expected)


def test_imputes_missing_years_and_fits_trends(spark, tmp_path):
    sparse_series = [None, 10, None, None, 40, 40, 40, 40, 40, 7, None]
    series_by_noc = {
        "gappy": sparse_series,
        "short": [1, 3, 2] + [None] * 8,
        "flat": [4] * 11,
        "none": [None] * 11,
    }
    rows = [occupation_row(noc, "A", values) for noc, values in series_by_noc.items()]
    append_rows(tmp_path, "employment_occupation", rows)
    assert_rows_equal(
        series.fill_blank_years(spark, str(tmp_path)).select(
            "noc", "year", "value", "method"
        ),
        [
            ("gappy", 2024, 10, "carried"),
            ("gappy", 2026, 20, "interpolated"),
            ("gappy", 2027, 30, "interpolated"),
            ("gappy", 2034, 7, "carried"),
            *(("short", year, 2, "carried") for year in range(2027, 2035)),
            *(("none", year, None, "unfilled") for year in range(2024, 2035)),
        ],
    )
    trends_df = series.employment_trend_fit(spark, str(tmp_path)).filter(
        "noc <> 'gappy'"
    )
    assert_rows_equal(
        trends_df.drop("description", "area"),
        [("short", 3, 0.5, 7, 0.25), ("flat", 11, 0, 4, None)],
    )


def test_single_null_year_drops_entire_series(spark, tmp_path):
    rows = [(COOKS, [1] * 10), (CLERKS, [2] * 10), (CLERKS, [None] + [3] * 9)]
    demand = [occupation_row(noc, "East", values, OPENINGS) for noc, values in rows]
    append_rows(tmp_path, "demand_occupation", demand)
    losses_df = losses.blank_cell_losses(spark, str(tmp_path))
    assert_rows_equal(losses_df, [("East", OPENINGS, 2, 1, 10, 10 + 20 + 27, 20 + 27)])


def test_groups_without_openings_are_hidden(spark, folder):
    hidden = [("East", "Office", 10), ("West", "Service", 20)]
    hidden += [("Orvandia", "Office", 50), ("Orvandia", "Service", 50)]
    assert_rows_equal(
        losses.hidden_drilldown_cells(spark, folder),
        [
            (area, broad, "Open", "no_openings", 1, employment)
            for area, broad, employment in hidden
        ],
    )


def test_multiple_sector_or_name_matches_double_count_industry(spark, folder):
    expected = [("East", 50, 0, 50, 0, 1), ("West", 50, 0, 50, 0, 1)]
    assert_rows_equal(losses.industry_match_audit(spark, folder), expected)


def test_occupation_outlook(spark, folder):
    outlook_df = occupations.occupation_outlook(spark, folder).filter("area = 'East'")
    assert_rows_equal(
        outlook_df.select(
            "noc", "job_openings", "employment", "growth", "openings_rate"
        ),
        [(COOKS, 42.75, 30, 2**0.1 - 1, 1.425), (CLERKS, None, 10, 0, None)],
    )


def test_only_valid_selections_return_data(spark, folder):
    resolved_df = selections.resolve_page_selections(spark, folder)
    expected_totals = {
        "openings": (2, -5 + 20),
        "employment": (1, 40),
        "growth": (1, 0),
    }
    assert_rows_equal(
        resolved_df,
        [
            (
                selection,
                f"{measure}_by_occupation",
                *(totals if selection == 2 else (0, 0)),
            )
            for selection in range(3)
            for measure, totals in expected_totals.items()
        ],
    )


def test_stacked_bars_are_ordered_by_component_median(spark, folder):
    bars_df = publish.publish_stacks_and_pies(spark, folder).filter(
        "dataset = 'openings_by_broad'"
    )
    assert_rows_equal(
        bars_df.select("category", "median_value", "median_order"),
        [("Office", (-5 + 20) / 2, 1), ("Service", (34 + 2.5) / 2, 2)] * 2,
    )
