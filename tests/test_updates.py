"""Test updates to saved results after revisions or mapping edits against hand-computed values."""

from math import inf

import pytest

from tests.builders import OPENINGS, append_rows, hours, occupation_row
from tests.support import assert_rows_equal, rows_of
from workhorizon.cli import main
from workhorizon.plans.dashboard import publish
from workhorizon.plans.dashboard.publish import publish_pages
from workhorizon.plans.dashboard.saved import SavedForecast
from workhorizon.plans.forecast.aliases import Aliases
from workhorizon.plans.forecast.inputs import Forecast, read_input
from workhorizon.plans.forecast.preprocess import save_results
from workhorizon.plans.industries.remap import (
    MAPPING_DEPENDENT_RESULTS,
    apply_edited_mapping,
)
from workhorizon.plans.revisions import republish
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import InputError, read_table


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("updates")
    employment = [
        occupation_row("#651", "A & B", [4.0, None, *[4.0] * 9], title="Tellers"),
        occupation_row(
            "#651", "A and B", [6.0, None, None, *[6.0] * 8], title="Cashiers"
        ),
        occupation_row("#652", "C", [50.0] * 11, title="Cooks"),
    ]
    revisions = [
        (1, "#651", "A & B", 2024, "set", 99.0, hours(1)),
        (2, "#651", "A and B", 2024, "delete", None, hours(2)),
        (3, "#652", "New", 2034, "set", 8.0, hours(1)),
        (4, "#652", "C", 2040, "set", 1.0, hours(1)),
        (5, None, "C", 2024, "set", 1.0, hours(1)),
    ]
    headcounts = {"Mining": 10.0, "Farm": 3.0, "BANKS": -2.0, None: 1.0}
    tables = {
        "employment_occupation": employment,
        "demand_occupation": [occupation_row("#651", "A & B", [1.0] * 10, OPENINGS)],
        "employment_revisions": [(*revision, hours(9)) for revision in revisions * 2],
        "employment_industry": [
            ("#T", "", n, "", "C", *[x] * 11) for n, x in headcounts.items()
        ],
        "demand_industry": [("#T", "", "Mining", OPENINGS, "C", *[2.0] * 10)],
        "industry_mapping": [("Mining", "Goods"), ("Farms", "Land")],
        "noc_broad": [("6", "Service")],
        "noc_teer": [("5", "Open")],
    }
    for name, rows in tables.items():
        append_rows(folder, name, rows)
    return str(folder)


def get_files_by_table(store):
    return {name: sorted(store.read(name).inputFiles()) for name in store}


def test_revised_series_is_merged_into_one_row(spark, folder, either_join):
    sheet = read_input(spark, folder, "employment_occupation")
    assert_rows_equal(
        republish.apply_revisions(
            sheet, read_table(spark, folder, "employment_revisions")
        ),
        [
            ("#651", "Cashiers", "A and B", 0, None, 4, *[10] * 8),
            ("#652", "Cooks", "C", *[50] * 11),
            ("#652", "Cooks", "New", *[0] * 10, 8),
        ],
    )


def test_republish_skips_intermediate_years_and_openings_join(
    spark, folder, monkeypatch
):
    forecast = Forecast.read(spark, folder)
    feed = read_table(spark, folder, "employment_revisions")
    results = save_results(forecast, TableFolder(spark))
    pages = publish_pages(SavedForecast.open(results), TableFolder(spark))
    materialize = republish.materialize
    materialized_cols = set()
    join_calls = []
    monkeypatch.setattr(
        republish,
        "materialize",
        lambda df: materialized_cols.update(df.columns) or materialize(df),
    )
    join = publish.join_lookup
    monkeypatch.setattr(
        publish, "join_lookup", lambda *args: join_calls.append(args) or join(*args)
    )
    republish.republish(forecast, feed, results, pages)
    assert {name for name in materialized_cols if name.startswith("y2")} == {
        "y2024",
        "y2034",
    }
    assert not join_calls


def test_revision_to_excluded_year_still_merges_series(spark, folder):
    sheet = read_input(spark, folder, "employment_occupation")
    assert_rows_equal(
        republish.apply_revisions(
            sheet, read_table(spark, folder, "employment_revisions"), [2030]
        ),
        [
            ("#651", "Cashiers", "A and B", 10),
            ("#652", "Cooks", "C", 50),
            ("#652", "Cooks", "New", 0),
        ],
    )


def test_revisions_propagate_to_pages_after_interruption(
    spark, folder, tmp_path, monkeypatch
):
    def interrupt_before_republish(*args, only_stale=False):
        if only_stale:
            raise KeyboardInterrupt
        publish_pages(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(republish, "publish_pages", interrupt_before_republish)
        republish.republish_after_revisions(spark, folder, str(tmp_path))
    main(["correct", folder, str(tmp_path / "results"), str(tmp_path / "pages")])

    results, pages = (
        TableFolder(spark, str(tmp_path / name)) for name in ("results", "pages")
    )
    assert_rows_equal(
        results.read("moved_figures")
        .filter("dataset RLIKE 'share|occupation'")
        .drop("dataset"),
        [
            ("A and B", None, "Employment: A and B", "changed", 10, 0),
            ("A and B", None, "Employment: All other regions", "changed", 40, 50),
            ("New", None, "Employment: New", "added", None, 0),
            ("New", None, "Employment: All other regions", "added", None, 50),
            ("A and B", "#651", "Cashiers", "removed", 6, None),
            ("A and B", "#651", "Tellers", "removed", 4, None),
            ("A and B", "#651", "Cashiers", "changed", 0, inf),
            ("A and B", "#651", "Tellers", "removed", 0, None),
            ("New", "#652", "Cooks", "added", None, inf),
        ],
    )
    assert_rows_equal(
        results.read("bad_revisions").select("revision_id", "fault"),
        [(4, "outside the sheet's years"), (5, "no noc")],
    )
    assert (
        sum("/00000001-" in files[0] for files in get_files_by_table(results).values())
        == 11
    )
    rewritten = [
        name
        for name, files in get_files_by_table(pages).items()
        if "/00000002-" in files[0]
    ]
    assert rewritten == ["filter_defaults", "occupation_page", "region_page"]
    rebuilt_pages = publish_pages(SavedForecast.open(results), TableFolder(spark))
    for name in rebuilt_pages:
        assert_rows_equal(pages.read(name), rows_of(rebuilt_pages.read(name)))


def test_edited_mapping_replaces_only_dependent_results(spark, folder, tmp_path):
    forecast = Forecast.read(spark, folder)
    results = save_results(forecast, TableFolder(spark, str(tmp_path / "saved")))
    files_before = get_files_by_table(results)
    entries = [
        ("Mining", "Land"),
        ("Farms", "Goods"),
        ("Firm", "Goods"),
        ("BANKS", "Money"),
    ]
    mapping_df = spark.createDataFrame(entries, "description string, industry string")
    with pytest.raises(InputError, match=r"lacks the column\(s\) aggregate_industry"):
        apply_edited_mapping(
            forecast,
            mapping_df,
            results,
            Aliases(columns={"description": "industry_name"}),
        )
    assert TableFolder(spark, results.path).version == 1

    lines = ["Name,Sector", *map(",".join, entries)]
    (tmp_path / "edited.csv").write_text("\n".join(lines))
    for _ in range(2):
        options = ["--name-column", "Name", "--sector-column", "Sector"]
        main(["remap", folder, results.path, str(tmp_path / "edited.csv"), *options])
        results = TableFolder(spark, results.path)
        assert_rows_equal(
            results.read("sector_shifts").drop("area"),
            [
                ("employment", "Goods", 10, 6, 10, 6),
                ("employment", "Land", 3, 10, 3, 10),
                ("employment", "Money", 0, -2, 0, -2),
                ("employment", None, -1, 0, -2, 1),
                ("job_openings", "Goods", 20, 0, 20, 0),
                ("job_openings", "Land", 0, 20, 0, 20),
            ],
        )
        assert_rows_equal(
            results.read("emp_agg_ind").select(
                "position", "aggregate_industry", "value"
            ),
            [(1, "Money", -2), (2, None, 1), (3, "Goods", 6), (4, "Land", 10)],
        )
    changed = {
        name
        for name, files in get_files_by_table(results).items()
        if files != files_before.get(name)
    }
    assert changed == {
        "sector_shifts",
        *(result.saved_as for result in MAPPING_DEPENDENT_RESULTS),
    }
    assert len(MAPPING_DEPENDENT_RESULTS) == 6
