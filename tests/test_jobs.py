"""End-to-end tests of job outputs and failure modes."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.builders import (
    OPENINGS,
    append_parquet_file,
    append_rows,
    occupation_row,
    build_valid_release,
)
from tests.support import assert_rows_equal
from workhorizon.cli import main
from workhorizon.plans.analysis.sheets import drop_constant_columns, pivot_measures
from workhorizon.plans.dashboard.pages import OCCUPATION_PAGE
from workhorizon.plans.dashboard.publish import read_page, show_selection
from workhorizon.plans.dashboard.saved import SavedForecast
from workhorizon.plans.dashboard.selections import filter_options
from workhorizon.plans.forecast.aliases import Aliases
from workhorizon.plans.forecast.export import (
    export_by_area,
    summarize_workbooks,
    rows_by_tab,
)
from workhorizon.plans.forecast.inputs import INPUT_COLUMNS, SHEET_COLUMNS, read_input
from workhorizon.plans.forecast.preprocess import describe_catalog, register_catalog
from workhorizon.plans.forecast.results import RESULTS
from workhorizon.plans.quality.inventory import describe_inputs
from workhorizon.plans.quality.losses import repeated_series_report
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import InputError
from workhorizon.sources.workbook_set import WorkbookSet


def write_single_area_forecast(folder: Path, area: str) -> str:
    """Write forecast inputs with two occupations in one area and empty industry tables."""
    codes = ("#65100", "#X")
    append_rows(
        folder,
        "employment_occupation",
        [occupation_row(c, area, [9.0] * 11) for c in codes],
    )
    demand_rows = [occupation_row(code, area, [1.0] * 10, OPENINGS) for code in codes]
    append_rows(folder, "demand_occupation", demand_rows)
    append_rows(folder, "noc_broad", [("6", "Service")])
    append_rows(folder, "noc_teer", [("5", "Open")])
    for name in ("demand_industry", "employment_industry", "industry_mapping"):
        append_rows(folder, name, [])
    return str(folder)


def list_exported_files(output_dir) -> list[Path]:
    """Return the workbook paths listed in index.csv, the only output file with a stable path."""
    entries = csv.DictReader(Path(output_dir, "index.csv").read_text().splitlines())
    return [Path(output_dir, entry["path"]) for entry in entries]


def test_reruns_replace_results_and_workbooks_and_keep_empty_tables(spark, tmp_path):
    results_dir = str(tmp_path / "saved")
    export_dir = str(tmp_path / "books")
    for area in ("Earlier", "Later"):
        main(
            [
                "preprocess",
                write_single_area_forecast(tmp_path / area, area),
                results_dir,
            ]
        )
        export_by_area(
            rows_by_tab(TableFolder(spark, results_dir)),
            WorkbookSet(spark, export_dir),
            3,
        )

    catalog = register_catalog(spark, results_dir)
    assert all(spark.table(r.saved_as).columns == r.columns.split() for r in RESULTS)
    assert_rows_equal(
        spark.sql("SELECT area, position FROM emp_occ"), [("Later", 1), ("Later", 2)]
    )
    assert_rows_equal(
        describe_catalog(catalog).filter("table_name IN ('jo_ind', 'jo_occ')"),
        [
            ("jo_ind", "region_jo_ind", "area", 0, 0, 0),
            ("jo_occ", "drilldown", "area,broad,teer", 4, 1, 0),
        ],
    )
    assert [file.name[:5] for file in list_exported_files(export_dir)] == [
        "later",
        "later",
    ]
    sheets_df = summarize_workbooks(WorkbookSet(spark, export_dir)).filter(
        "sheet LIKE '%_all' OR sheet_number = 20"
    )
    assert_rows_equal(
        sheets_df.drop("area", "sheet"),
        [(12, 4, 0), (13, 2, 18), (14, 2, 0), (20, 0, 0)],
    )


def test_pipeline_builds_dashboard_and_workbooks_from_downloads(spark, tmp_path):
    downloads_dir, results_dir, site_dir, export_dir = (
        tmp_path / name for name in ("in", "saved", "site", "books")
    )
    downloads_dir.mkdir()
    for name, content in build_valid_release(base_year=2030).items():
        (downloads_dir / name).write_bytes(content)
    main(["releases", "--downloads", str(downloads_dir), str(results_dir)])
    main(["dashboard", str(results_dir), str(site_dir), "--default-area", "Whole"])
    main(["export", str(results_dir), str(export_dir)])

    site_tables = TableFolder(spark, str(site_dir))
    area_defaults = [
        (page, "area", "Whole") for page in ("region", "occupation", "industry")
    ]
    noc_defaults = [
        ("occupation", "broad", "Service"),
        ("occupation", "teer", "Open entry"),
    ]
    assert_rows_equal(site_tables.read("filter_defaults"), area_defaults + noc_defaults)
    assert_rows_equal(
        site_tables.read("filter_options").filter("control <> 'area'").drop("page"),
        [
            ("broad", "Office", 1, 0),
            ("broad", "Service", 2, 8),
            ("teer", "Open entry", 1, 8),
        ],
    )
    bars_df = read_page(
        site_tables, OCCUPATION_PAGE, area="Whole", broad="Service", teer="Open entry"
    )
    assert_rows_equal(
        bars_df.filter("dataset NOT LIKE 'openings%'").select("caption"),
        [("Cashiers\nValue = 1",), ("Cashiers\nValue = 27.1%",)],
    )
    files = list_exported_files(export_dir)
    sheets = brute_force.read_worksheets(files[0].read_bytes())
    assert len(files) == 8
    assert [(name, list(rows[1].values())) for name, rows in sheets.items()] == [
        (result.tab, result.columns.split()) for result in RESULTS
    ]
    with pytest.raises(SystemExit, match="release 3 has no results"):
        main(["export", str(results_dir), str(export_dir), "--release", "3"])


def test_preprocesses_aliased_inputs_and_builds_pages_from_saved_results(
    spark, tmp_path, capsys
):
    input_dir = write_single_area_forecast(tmp_path / "plain", "A")
    aliased_dir = tmp_path / "renamed"
    column_aliases = {
        "Region.Name": "geographic_area",
        "noc": "description",
        "description": "noc",
    }
    aliases = Aliases({f"our_{name}": name for name in INPUT_COLUMNS}, column_aliases)
    alias_by_column = {canonical: alias for alias, canonical in column_aliases.items()}
    # Only an office occupation still has openings, so no result contains the default group's label.
    extra_rows = [
        occupation_row(c, "A", [x] * 10, OPENINGS)
        for c, x in (("#65100", -1), ("#15", 2))
    ]
    append_rows(input_dir, "demand_occupation", extra_rows)
    append_rows(input_dir, "noc_broad", [("1", "Office")])
    for alias, name in aliases.tables.items():
        table = pq.read_table(f"{input_dir}/{name}.parquet")
        append_parquet_file(
            aliased_dir,
            alias,
            table.rename_columns(
                [alias_by_column.get(c, c) for c in table.schema.names]
            ),
        )
    report_df = describe_inputs(spark, str(aliased_dir), aliases).filter(
        "column_name = 'noc' AND row_count = 2"
    )
    assert_rows_equal(
        report_df.drop("table_name"),
        [("noc", "our_employment_occupation", "description", 2, 0, 8)],
    )

    results_dir, site_dir, aliases_path = (
        str(tmp_path / name) for name in ("saved", "site", "names.json")
    )
    Path(aliases_path).write_text(json.dumps(vars(aliases)))
    main(["preprocess", str(aliased_dir), results_dir, "--aliases", aliases_path])
    aliased_dir.rename(tmp_path / "archived")
    main(["dashboard", results_dir, site_dir])
    defaults_df = (
        TableFolder(spark, site_dir).read("filter_defaults").filter("control <> 'area'")
    )
    assert_rows_equal(defaults_df.select("choice"), [("Service",), ("Open",)])

    capsys.readouterr()
    main(["show", results_dir, "--area", "A", "--broad", "Office"])
    bars = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    drilldown_rows = [
        (bar["category"], bar["job_openings"])
        for bar in bars
        if bar["page"] == "occupation"
    ]
    assert drilldown_rows == [("Title #15", 20)] * 2
    forecast = SavedForecast.open(TableFolder(spark, results_dir))
    assert_rows_equal(
        show_selection(forecast, "A").select("page").distinct(), [("region",)]
    )
    assert show_selection(forecast, "Nowhere").isEmpty()
    with pytest.raises(SystemExit, match="holds no complete results"):
        main(["show", site_dir])


@pytest.mark.parametrize(
    ("aliases", "message"),
    [
        (
            Aliases({"noc_teer": "noc_broad"}),
            "noc_broad and noc_teer would both be read as",
        ),
        (Aliases({"noc_broad": "other"}), "no table in .* is read as noc_broad"),
        (
            Aliases(columns={"broad_num": "broad"}),
            "broad_num and broad would both be read as",
        ),
        (Aliases(columns={"broad": "label"}), r"lacks the column\(s\) broad"),
    ],
)
def test_aliases_that_collide_or_hide_an_input_raise_input_error(
    spark, awkward_folder, aliases, message
):
    with pytest.raises(InputError, match=message):
        read_input(spark, awkward_folder, "noc_broad", aliases)


def test_table_specific_alias_does_not_affect_other_tables(spark):
    df = spark.sql("SELECT 1 AS industry, 2 AS region")
    aliases = Aliases(
        columns={"region": "geographic_area", "industry": "trade"},
        columns_of={"industry_mapping": {"industry": "industry_name"}},
    )
    assert aliases.rename(df, "industry_mapping").columns == [
        "industry_name",
        "geographic_area",
    ]
    assert aliases.rename(df, "demand_industry").columns == ["trade", "geographic_area"]


def test_duplicates_are_reported_for_sheets_without_variable_column(spark, tmp_path):
    input_dir = write_single_area_forecast(tmp_path / "plain", "A")
    for name in SHEET_COLUMNS:
        table = pq.read_table(f"{input_dir}/{name}.parquet")
        for _ in range(2):
            append_parquet_file(
                tmp_path,
                name,
                table if "demand" in name else table.drop_columns("variable"),
            )
    report_df = repeated_series_report(spark, str(tmp_path)).filter("digits = '65'")
    assert_rows_equal(
        report_df.select("variable", "row_count", "kind"),
        [(None, 2, "copy"), (OPENINGS, 2, "copy")],
    )


def test_missing_tables_or_columns_raise_input_error(spark, awkward_folder, tmp_path):
    table = pq.read_table(f"{awkward_folder}/demand_occupation.parquet")
    append_parquet_file(
        tmp_path, "demand_occupation", table.drop_columns(["noc", "variable"])
    )
    append_parquet_file(tmp_path, "demand_industry", table.select(range(5)))
    expected_errors = {
        "demand_occupation": r"demand_occupation lacks the column\(s\) noc, variable",
        "demand_industry": "demand_industry has no year columns",
        "noc_teer": "there is no table noc_teer",
    }
    for name, message in expected_errors.items():
        with pytest.raises(InputError, match=message):
            read_input(spark, str(tmp_path), name)


def test_drop_constant_columns_preserves_rows_and_required_columns(spark, tmp_path):
    drop_constant_columns(
        spark, write_single_area_forecast(tmp_path, "A"), str(tmp_path / "out")
    )
    saved_df = TableFolder(spark, str(tmp_path / "out")).read("employment_occupation")
    for df in (saved_df, spark.table("employment_occupation_trimmed")):
        assert df.columns[:4] == ["noc", "description", "geographic_area", "y2024"]
        assert (df.count(), len(df.columns)) == (2, 14)


def test_pivot_quarantines_conflicting_rows(spark, tmp_path):
    rows = [
        ("#T", None, None, OPENINGS, area, *[1.0] * 10)
        for area in ("A & B", "A and B", "C")
    ]
    append_rows(tmp_path, "demand_industry", rows)
    pivoted_df = pivot_measures(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows_equal(pivoted_df.groupBy("area").count(), [("C", 10)])
    conflicts_df = TableFolder(spark, str(tmp_path / "out")).read("conflicting_rows")
    assert_rows_equal(conflicts_df.drop("area"), rows[:2])


def test_filter_options_writes_link_keys_for_each_choice(spark, tmp_path):
    filter_options(
        spark, write_single_area_forecast(tmp_path, "A"), str(tmp_path / "out")
    )
    link_key = ["A", "Service", "Open"]
    keys_df = TableFolder(spark, str(tmp_path / "out")).read("choice_keys").dropna()
    assert_rows_equal(
        keys_df,
        [(*choice, link_key) for choice in zip(("area", "broad", "teer"), link_key)],
    )
