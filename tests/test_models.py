"""Approximate queries and ML models, checked against their error bounds."""

import random
from collections import Counter
from math import ceil, floor

import numpy as np
import pytest

from tests.builders import EXPANSION, OPENINGS, REPLACEMENT, append_rows, occupation_row
from tests.support import assert_rows_equal, connect_duckdb, get_data_dir, rows_of
from workhorizon.plans.analysis.occupations import approx_growth_quantiles
from workhorizon.plans.analysis.regions import approx_occupation_counts
from workhorizon.plans.analysis.series import cluster_growth_paths
from workhorizon.plans.analysis.sql import OCCUPATION_YEARLY_TOTALS
from workhorizon.plans.forecast.sql import OCCUPATION_EMPLOYMENT, OCCUPATION_END_POINTS
from workhorizon.plans.industries.sectors import (
    predict_industry_sector,
    predict_sectors,
)
from workhorizon.plans.quality.anomalies import flag_unusual_series
from workhorizon.sources.folder import TableFolder


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return get_data_dir("sf0.1") if request.param == "sample" else awkward_folder


def fetch(folder, query):
    with connect_duckdb(folder) as conn:
        return conn.execute(query).fetchall()


def test_growth_percentiles_are_within_one_percent_rank_error(spark, folder):
    query = f"""SELECT area, list_sort(list(pow(last / first, 0.1::DOUBLE) - 1))
        FROM {OCCUPATION_END_POINTS} WHERE first > 0 AND last >= 0 GROUP BY area"""
    rates = dict(fetch(folder, query))
    actual = rows_of(approx_growth_quantiles(spark, folder))
    assert Counter(row[0] for row in actual) == dict.fromkeys(rates, 5)
    for area, percentile, count, growth in actual:
        assert count == len(rates[area])
        min_rank = max(floor((percentile - 1) * count / 100), 1)
        max_rank = min(ceil((percentile + 1) * count / 100), count)
        assert (
            rates[area][min_rank - 1] - 1e-12
            <= growth
            <= rates[area][max_rank - 1] + 1e-12
        )


def test_occupation_counts_are_within_five_percent(spark, folder):
    query = f"""SELECT ['area_broad', 'area', 'broad', 'all'][grouping(area, broad) + 1], area,
            broad, sum(y2024), count(DISTINCT noc)
        FROM {OCCUPATION_EMPLOYMENT} WHERE noc IS NOT NULL AND y2024 > 0 AND area <> 'Orvandia'
        GROUP BY CUBE (area, broad)"""
    exact_counts = {row[:4]: row[4] for row in fetch(folder, query)}
    actual = rows_of(approx_occupation_counts(spark, folder))
    assert len(actual) == len(exact_counts)
    assert all(
        row[4] == pytest.approx(exact_counts[row[:4]], rel=0.05, abs=2)
        for row in actual
    )


def clustering_cost(spark, folder, output_dir):
    """Cluster the growth paths, validate the result and return the within-cluster sum of squares."""
    query = f"""SELECT noc, description, area, list(figure ORDER BY year) FROM {OCCUPATION_YEARLY_TOTALS}
        WHERE figure > 0 GROUP BY ALL HAVING count(*) = 11"""
    expected = {
        row[:3]: np.log(np.array(row[3][1:]) / row[3][0])
        for row in fetch(folder, query)
    }
    actual = rows_of(cluster_growth_paths(spark, folder, output_dir))
    assert Counter(row[:3] for row in actual) == dict.fromkeys(expected, 1)
    paths = np.array([expected[row[:3]] for row in actual])
    labels = np.array([r[3] for r in actual])
    assert set(labels) == set(range(labels.max() + 1)) <= set(range(6))
    centroids = np.array(
        [paths[labels == cluster].mean(axis=0) for cluster in sorted(set(labels))]
    )
    distances = np.linalg.norm(paths[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(paths)), labels]
    assert np.allclose([row[4] for row in actual], assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    saved_centroids = (
        TableFolder(spark, output_dir).read("centres").orderBy("cluster").collect()
    )
    assert np.allclose([row.centre for row in saved_centroids], centroids)
    return (assigned_distances**2).sum()


def test_clustering_converges(spark, folder, tmp_path):
    clustering_cost(spark, folder, str(tmp_path))


def test_clustering_recovers_imbalanced_synthetic_clusters(spark, tmp_path):
    rng = np.random.default_rng(8)
    size_by_rate = {0.0: 9000, 0.05: 500, -0.05: 500, 0.3: 40, -0.4: 3, 0.9: 1}
    log_paths = [
        rate * np.arange(11) + rng.normal(0, 0.002, (n, 11))
        for rate, n in size_by_rate.items()
    ]
    rows = [
        occupation_row(str(n), "A", np.exp(path))
        for n, path in enumerate(np.vstack(log_paths))
    ]
    append_rows(tmp_path, "employment_occupation", rows)
    ground_truth_cost = sum(
        len(paths) * (paths[:, 1:] - paths[:, :1]).var(axis=0).sum()
        for paths in log_paths
    )
    assert (
        clustering_cost(spark, str(tmp_path), str(tmp_path / "out"))
        <= 1.01 * ground_truth_cost
    )


@pytest.mark.parametrize(("scale", "margin"), [("sf0.01", 0.1), ("sf0.1", 0.3)])
def test_sector_classifier_beats_majority_baseline_on_held_out_names(
    spark, tmp_path, scale, margin
):
    predictions = rows_of(
        predict_industry_sector(spark, get_data_dir(scale), str(tmp_path))
    )
    class_counts = Counter(sector for _, sector, _ in predictions if sector is not None)
    accuracy = (
        sum(sector == predicted for _, sector, predicted in predictions)
        / class_counts.total()
    )
    baseline_accuracy = max(class_counts.values()) / class_counts.total()
    assert {predicted for _, _, predicted in predictions} <= set(class_counts)
    assert accuracy >= baseline_accuracy + margin
    report_df = TableFolder(spark, str(tmp_path)).read("accuracy")
    assert_rows_equal(report_df, [(class_counts.total(), accuracy, baseline_accuracy)])


@pytest.mark.parametrize(
    "cases",
    [
        [("Coal mining", "Goods", None), ("", None, "Goods")],
        [("Coal mining", None, None)],
        [
            ("Coal mining", "Goods", "Goods"),
            ("Salt mining", "Goods", "Goods"),
            ("Iron mining", "Goods", "Goods"),
            ("Data mining", "Only this name", "Goods"),
            ("Book shops", "Trade", "Trade"),
            ("Shoe shops", "Trade", "Trade"),
            ("Hat shops (except mining)", None, "Trade"),
        ],
        [
            *(
                (f"{goods} shops", "Trade", "Trade")
                for goods in ("Book", "Shoe", "Hat", "Toy")
            ),
            *(
                (name, "Energy", "Energy")
                for name in ("Oil and gas", "Raw gas", "Oil, gas")
            ),
            *((name, "Goods", "Goods") for name in ("北方 林业", "南方 林业", "林业")),
            ("Gas", None, "Energy"),
        ],
    ],
)
def test_sector_prediction_has_no_label_leakage(spark, cases):
    names_df = spark.createDataFrame(
        [case[:2] for case in cases], "name string, known_sector string"
    )
    assert_rows_equal(predict_sectors(names_df), cases)


def test_flags_injected_anomalies_but_not_area_wide_decline(spark, tmp_path):
    rng = random.Random(9)
    employment, demand = {}, {}
    for area in "ABCDEFGH":
        for noc in (f"#65{number:03}" for number in range(20)):
            rate = -0.08 if area == "H" else 0.01
            employment[noc, area] = [
                1000 * (1 + rate) ** n + rng.gauss(0, 2) for n in range(11)
            ]
            for variable in (REPLACEMENT, OPENINGS):
                demand[noc, area, variable] = [rng.gauss(25, 1) for _ in range(10)]
            demand[noc, area, EXPANSION] = np.diff(employment[noc, area]).tolist()
    # Inject synthetic anomalies: misplaced decimal points, spikes, swings and wrong units.
    employment["#65001", "A"][4] *= 10
    demand["#65002", "B", OPENINGS][7] = 900.0
    demand["#65003", "C", REPLACEMENT] = [400.0] * 10
    employment["#65004", "D"][2:5] = [None] * 3
    demand["#65005", "E", OPENINGS] = [1e6] * 10
    demand["#65006", "E", EXPANSION][3] = 5e5
    demand["#65007", "F", REPLACEMENT][2:4] = [5025.0, -4975.0]
    demand["#65008", "G", OPENINGS][5] = 1e5
    del employment["#65008", "G"], employment["#65009", "G"]
    employment[None, None] = [None] * 11
    rows = [
        occupation_row(noc, area, values) for (noc, area), values in employment.items()
    ]
    append_rows(tmp_path, "employment_occupation", rows + rows[:30])
    append_rows(
        tmp_path,
        "demand_occupation",
        [
            occupation_row(noc, area, values, name)
            for (noc, area, name), values in demand.items()
        ],
    )
    append_rows(tmp_path, "noc_broad", [("6", "Service")])
    append_rows(tmp_path, "noc_teer", [("5", "Open")])
    assert_rows_equal(
        flag_unusual_series(spark, str(tmp_path)).select(
            "rank", "noc", "area", "signal"
        ),
        [
            (1, "#65005", "E", "openings_level"),
            (2, "#65006", "E", "expansion_swing"),
            (3, "#65008", "G", "openings_swing"),
            (4, "#65001", "A", "employment_jump"),
            (5, "#65007", "F", "replacement_swing"),
            (6, "#65002", "B", "openings_swing"),
            (7, "#65003", "C", "replacement_level"),
        ],
    )
    assert flag_unusual_series(spark, str(tmp_path), min_score=0).count() == 8 * 20
