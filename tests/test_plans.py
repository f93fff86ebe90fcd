"""Tests for physical plan properties that results on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_data_dir
from workhorizon.execution import materialize
from workhorizon.operators import ranking
from workhorizon.operators.balancing import fit_margins
from workhorizon.operators.fuzzy import fuzzy_match_keys
from workhorizon.operators.joins import (
    ReusableLookupJoin,
    join_lookup,
    null_safe_join,
    join_on_shared_columns,
)
from workhorizon.operators.sketches import heavy_hitters
from workhorizon.plans.analysis.series import series_cagr
from workhorizon.plans.dashboard.pages import industry_overview
from workhorizon.plans.dashboard.publish import build_dashboard_pages
from workhorizon.plans.forecast import tables
from workhorizon.plans.forecast.inputs import Forecast
from workhorizon.plans.forecast.preprocess import preprocess_forecast
from workhorizon.plans.quality.reconcile import expansion_employment_check
from workhorizon.plans.releases.downloads import get_latest_file_ids, read_release_files


@pytest.fixture
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_growth_reads_only_first_and_last_year_columns(spark, folder, plan):
    read_schema = "struct<noc:string,geographic_area:string,y2024:double,y2034:double>"
    assert f"ReadSchema: {read_schema}" in plan(tables.growth_by_broad(spark, folder))


def test_variable_and_area_filters_are_pushed_down(spark, folder, plan):
    assert "PushedFilters: [In(variable" in plan(
        tables.openings_by_region(spark, folder)
    )
    sheets = ["demand_industry"]
    area_forecast = Forecast.read(spark, folder, sheets).within("Hill and Dale", sheets)
    assert "StringStartsWith(geographic_area,Hill )" in plan(
        area_forecast["demand_industry"]
    )


def test_latest_files_are_selected_without_reading_content(spark, folder, plan):
    assert "content" not in plan(get_latest_file_ids(read_release_files(spark, folder)))


@pytest.mark.parametrize("query", [series_cagr, expansion_employment_check])
def test_series_queries_use_one_shuffle_and_no_python_udfs(spark, folder, plan, query):
    plan_text = plan(query(spark, folder))
    assert plan_text.count(") Exchange") == 1
    assert "Python" not in plan_text


def test_fuzzy_matching_uses_equi_joins_and_no_python_udfs(spark, folder, plan):
    forecast = Forecast.read(spark, folder, ["demand_industry", "industry_mapping"])
    plan_text = plan(
        fuzzy_match_keys(*forecast.tables.values(), "industry", "industry_name")
    )
    assert not any(node in plan_text for node in ("NestedLoop", "Cartesian", "Python"))


def test_top_industries_are_pruned_before_the_shuffle(spark, folder, plan, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        ranking, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    tables.top_industry_employment(spark, folder)
    assert "WindowGroupLimit" in plan(materialized[0])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_hot_key_is_salted_above_broadcast_threshold(
    spark, partitions_apart, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(80_000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, NULL) AS key", "id"
    )
    entries = spark.range(0, 40_000, 8).selectExpr(
        "if(id > 8, id, NULL) AS key", "id AS label"
    )
    lookup = materialize(entries)
    joined = join_lookup(df, lookup, ["key"], how)
    expected = null_safe_join(df, lookup, ["key"], how)
    assert joined.columns == expected.columns
    assert joined.exceptAll(expected).isEmpty() and expected.exceptAll(joined).isEmpty()
    sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 0.5 * sum(sizes)


def test_salted_join_does_not_shuffle_key_copies_or_hashes(spark, configure, plan):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df, lookup = (materialize(spark.range(size)) for size in (500, 9))
    col_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", plan(join_lookup(df, lookup, ["id"]))
    )
    assert col_counts == ["2", "2"]


def test_hot_key_detection_does_not_recompute_input(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = spark.range(500).mapInArrow(count_rows, "id bigint")
    assert join_lookup(df, materialize(spark.range(9)), ["id"], "inner").count() == 9
    assert rows_computed.value == 500


def test_reusable_join_shuffles_only_the_lookup(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df, lookup = (materialize(spark.range(size)) for size in (500, 9))
    with ReusableLookupJoin(df, ["id"]) as reusable_join:
        reusable_join.join(lookup).explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


def test_numbering_duplicate_rows_is_distributed_across_partitions(spark):
    df = materialize(
        spark.range(2_000_000, numPartitions=8).selectExpr("'a' key", "1D value")
    )
    numbered = ranking.number_rows(df, ["key"], ["value"], "place")
    totals = numbered.agg(F.min("place"), F.max("place"), F.sum("place"))
    assert totals.first() == (1, 2_000_000, 1_000_000 * 2_000_001)
    partition_stats = numbered.groupBy(F.spark_partition_id()).agg(
        F.count("place"), F.max("place")
    )
    assert max(size for _, size, _ in partition_stats.collect()) <= 500_000


def test_full_join_distributes_hot_key_across_partitions(spark, partitions_apart):
    left, right = (
        spark.range(600).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    joined = join_on_shared_columns(left, right)
    sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 0.5 * sum(sizes) and sum(sizes) == 600 * 600


def test_full_join_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(
    spark, partitions_apart, writes
):
    left, right = (
        spark.range(300_000).selectExpr(
            "if(id % 200 = 0, NULL, id) AS key", f"id AS {name}"
        )
        for name in "ab"
    )
    joined = join_on_shared_columns(left, right)
    sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 0.5 * sum(sizes) and sum(sizes) == 1500 * 1500 + 298_500
    assert not writes


def test_heavy_hitters_sketch_is_bounded_and_never_underestimates(spark):
    df = spark.range(1, 200_001, numPartitions=16).selectExpr(
        "CASE WHEN id % 10 = 0 THEN -1 WHEN id <= 3000 THEN -2 ELSE id END AS value"
    )
    row_count, estimates, _ = heavy_hitters(df, "value", counters=600)
    assert row_count == 200_000 and len(estimates) <= 600
    assert 20_000 <= estimates[-1] <= 22_000 and 2700 <= estimates[-2] <= 4700
    assert heavy_hitters(df.limit(0), "value").rows == 0


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (tables.openings_by_occupation, 0),
        (tables.employment_by_occupation, 0),
        (tables.growth_by_occupation, 0),
        (tables.top_industry_openings, 3),
        (industry_overview, 7),
        (preprocess_forecast, 20 + 10),
        (build_dashboard_pages, 20 + 5 + 16),
    ],
)
def test_intermediate_writes_stay_within_limit(spark, folder, writes, query, most):
    query(spark, folder)
    assert len(writes) <= most


def test_balancing_detects_hot_keys_once_per_margin(spark, configure, writes):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    cells = spark.range(6).selectExpr(
        "id % 2 a", "id % 3 b", "id + 1 v", "3 a_target", "2 b_target"
    )
    balanced = fit_margins(cells, "v", "a", "b", cycles=3)
    assert balanced.agg(F.sum("balanced")).first()[0] == pytest.approx(6)
    # Writes: the cells, two key-frequency tables, two factor tables per cycle, two for the last join.
    assert len(writes) == 1 + 2 + 2 * 3 + 2
