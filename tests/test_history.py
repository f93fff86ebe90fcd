"""Forecast history across successive releases, checked against hand-computed results."""

import math
import shutil

import pytest
from pyspark.sql import functions as F

from tests.builders import RELEASE_AREAS, append_rows, hours, build_constant_release
from tests.support import assert_matches_sql, assert_rows_equal, rows_of
from workhorizon.plans.history import store
from workhorizon.plans.history.comparisons import (
    backtest_forecast_accuracy,
    release_forecast_changes,
)
from workhorizon.plans.history.sql import FIGURE_HISTORY
from workhorizon.plans.history.validity import (
    add_release_validation,
    filter_valid_releases,
    read_figures,
    read_releases,
)
from workhorizon.sources.folder import TableFolder

# Release ID -> (base year, employment per area, annual openings per area), in publication order.
RELEASES = {
    30: (2020, 100, 5),
    10: (2021, 80, 7),
    20: (2022, 100, 7),
    40: (2032, 100, 7),
}
CELL_FILTER = "area = 'A' AND variable = 'Employment' AND year = 2025"
EXPECTED_CELL_VERSIONS = [(30, 10, 100), (10, 20, 80), (20, 40, 100)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("history")
    release_rows = [
        (release_id, 1, hours(index)) for index, release_id in enumerate(RELEASES)
    ]
    figure_rows = [
        row
        for release_id, params in RELEASES.items()
        for row in build_constant_release(release_id, *params)
    ]
    invalid_releases = {
        50: build_constant_release(50, 2021, 1, 1),
        51: [row for row in build_constant_release(51, 2021, 1, 1) if row[5] != 2025],
        52: [
            row
            for row in build_constant_release(52, 2021, 1, 1)
            if row[3] == "Employment"
        ],
        53: build_constant_release(53, 2021, 1, 1, RELEASE_AREAS[1:]),
    }
    release_rows += [
        (release_id, 1, hours(1.5) if release_id > 50 else None)
        for release_id in invalid_releases
    ]
    append_rows(folder, "forecast_releases", release_rows)
    append_rows(
        folder,
        "forecast_figures",
        figure_rows + [row for rows in invalid_releases.values() for row in rows],
    )
    return str(folder)


def get_cell_versions(history_df):
    return history_df.filter(CELL_FILTER).select(
        "from_release_id", "to_release_id", "value"
    )


def test_changes_cover_overlapping_years_and_skip_invalid_releases(
    spark, folder, tmp_path
):
    changes_df = release_forecast_changes(spark, folder, str(tmp_path)).filter(
        "area = 'A'"
    )
    assert_rows_equal(
        changes_df.drop("area", "forecast_id"),
        [
            (10, 30, 2021, 2030, 45, 63, 18, 0, 0, 0),
            (20, 10, 2022, 2031, 63, 63, 0, 0, 0, 0),
            (40, 20, *[None] * 8),
        ],
    )
    excluded_df = TableFolder(spark, str(tmp_path)).read("left_out")
    assert_rows_equal(
        excluded_df.select("release_id", F.substring_index("reason", " ", -2)),
        [
            (50, "not published"),
            (51, "consecutive years"),
            (52, "those years"),
            (53, "eight areas"),
        ],
    )


def test_backtest_compares_forecasts_with_later_base_years(spark, folder):
    errors_df = (
        backtest_forecast_accuracy(spark, folder)
        .filter("area = 'A'")
        .drop("forecast_id", "area")
    )
    assert_rows_equal(errors_df, [(1, 2, 0, 40 / 180), (2, 1, 0, 0), (10, 1, 0, 0)])


def test_late_release_splits_validity_interval_and_reload_is_idempotent(
    spark, folder, tmp_path
):
    tables = TableFolder(spark, str(tmp_path))

    def load_and_get_versions(*release_ids):
        releases_df = read_releases(spark, folder).filter(
            F.col("release_id").isin(*release_ids)
        )
        store.load_releases(releases_df, read_figures(spark, folder), tables)
        return get_cell_versions(store.read_history(tables))

    assert_rows_equal(load_and_get_versions(30, 20), [(30, None, 100)])
    assert_rows_equal(load_and_get_versions(10, 20, 40), EXPECTED_CELL_VERSIONS)
    assert_rows_equal(load_and_get_versions(10), EXPECTED_CELL_VERSIONS)
    assert tables.version == 2
    for hour, expected in ((-1, []), (0, [100]), (1.9, [80]), (2, [100]), (3, [])):
        snapshot_df = store.forecast_as_of(tables, 1, hours(hour)).filter(CELL_FILTER)
        assert [row.value for row in snapshot_df.collect()] == expected


def test_rows_with_unchanged_sum_do_not_create_new_version(spark, tmp_path):
    terms = [0.1, 1e9 + 0.7, -0.3, 1e-7, 2 / 3]
    cases = {
        "with zeros": ([100 / 3], [0.0, 100 / 3, 0.0, None]),
        "reordered": (terms, terms[::-1]),
        "tiny": ([1e-300], [1e-300, 0.0, 0.0]),
        "huge": ([1.7e308], [0.0, 1.7e308, 0.0]),
        "last bit": ([0.3], [0.1 + 0.2]),
    }
    append_rows(
        tmp_path,
        "forecast_releases",
        [(release_id, 1, hours(release_id)) for release_id in (0, 1)],
    )
    append_rows(
        tmp_path,
        "forecast_figures",
        [
            (release_id, noc, None, "Employment", "A", 2020, value)
            for noc, versions in cases.items()
            for release_id, values in enumerate(versions)
            for value in values
        ],
    )
    tables, folder = TableFolder(spark), str(tmp_path)
    store.load_releases(
        read_releases(spark, folder), read_figures(spark, folder), tables
    )
    assert sorted(rows_of(store.read_history(tables).select("noc", "value"))) == [
        ("huge", 1.7e308),
        ("last bit", 0.3),
        ("last bit", 0.1 + 0.2),
        ("reordered", math.fsum(terms)),
        ("tiny", 1e-300),
        ("with zeros", 100 / 3),
    ]


def test_incremental_load_writes_only_changed_intervals(spark, folder):
    tables = TableFolder(spark)
    releases_df = read_releases(spark, folder)
    figures_df = read_figures(spark, folder).filter(
        "area = 'A' AND variable = 'Employment'"
    )
    row_counts = []
    for release_id in (20, 30, 40):
        store.load_releases(
            releases_df.filter(F.col("release_id") == release_id), figures_df, tables
        )
        row_counts.append(
            (tables.read("history").count(), tables.read("retired").count())
        )
    # The earlier release backdates nine intervals. The latest closes ten and leaves 2032's open.
    assert row_counts == [(11, 0), (11 + 11, 9), (22 + 10 + 10, 9 + 10)]


def test_history_is_independent_of_load_order(spark, awkward_folder):
    releases_df = read_releases(spark, awkward_folder)
    figures_df = read_figures(spark, awkward_folder)
    valid_df = filter_valid_releases(add_release_validation(releases_df, figures_df))
    tables = TableFolder(spark)
    for batch in range(3):
        store.load_releases(
            valid_df.filter(F.col("release_id") % 3 == batch), figures_df, tables
        )
    assert_matches_sql(store.read_history(tables), FIGURE_HISTORY, awkward_folder)


def test_growth_is_compared_across_overlapping_years(spark, tmp_path):
    append_rows(
        tmp_path,
        "forecast_releases",
        [(release_id, 1, hours(release_id)) for release_id in (1, 2)],
    )
    for release_id, factor in ((1, 1.1), (2, 0.5)):
        rows = build_constant_release(release_id, 2019 + release_id, 100, 1)
        append_rows(
            tmp_path,
            "forecast_figures",
            [(*r[:6], factor ** (r[5] - 2020)) for r in rows],
        )
    changes_df = release_forecast_changes(spark, str(tmp_path)).filter("area = 'A'")
    assert_rows_equal(
        changes_df.select("old_growth", "new_growth", "growth_change"),
        [(0.1, -0.5, -0.6)],
    )


def test_interrupted_load_resumes(spark, folder, tmp_path, monkeypatch):
    input_dir = str(shutil.copytree(folder, tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    append_rows(input_dir, "forecast_releases", [(60, 2, hours(0))])
    append_rows(input_dir, "forecast_figures", build_constant_release(60, 2020, 7, 1))
    original_upsert = TableFolder.upsert

    def interrupt_second_batch(tables, *args):
        if tables.version == 2:
            raise KeyboardInterrupt
        return original_upsert(tables, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableFolder, "upsert", interrupt_second_batch)
        store.build_forecast_history(spark, input_dir, output_dir)
    assert_rows_equal(
        get_cell_versions(store.read_history(TableFolder(spark, output_dir))),
        EXPECTED_CELL_VERSIONS,
    )
    resumed_df = store.build_forecast_history(spark, input_dir, output_dir)
    assert_rows_equal(
        get_cell_versions(resumed_df), [*EXPECTED_CELL_VERSIONS, (60, None, 7)]
    )
