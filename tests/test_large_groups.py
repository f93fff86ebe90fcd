"""Skew handling for hot join keys and series that are too large for a single task."""

from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from workhorizon.operators import joins
from workhorizon.operators.series import nest_cells_in_chunks
from workhorizon.operators.sketches import heavy_hitters, sample_frequent_values
from workhorizon.plans.analysis.series import nest_series


def test_sampling_finds_low_share_frequent_values_and_ignores_unique_values(spark):
    values_df = spark.range(1_000_000).selectExpr(
        "if(id % 100 = 0, -1 - id % 5000, id) AS count"
    )
    actual = rows_of(sample_frequent_values(values_df, "count", min_rows=150))
    assert sorted(actual) == [(value,) for value in range(-4901, 0, 100)]


def test_high_fanout_key_missed_by_sketch_is_split_across_partitions(
    spark, monkeypatch, partitions_apart, either_join
):
    monkeypatch.setattr(joins, "heavy_hitters", partial(heavy_hitters, counters=12))
    left_df = spark.range(60_000).selectExpr(
        "if(id % 100 = 0, -1, id) AS key", "id AS a"
    )
    right_df = spark.range(30_000, 90_000).selectExpr(
        "if(id % 100 = 0, -1, id) AS key", "id AS b"
    )
    joined_df = joins.join_on_shared_columns(left_df, right_df)
    agg_exprs = F.count("*"), F.sum(
        F.hash("key", F.nvl("a", F.lit(-1)), F.nvl("b", F.lit(-1)))
    )
    _, row_counts, checksums = zip(
        *joined_df.groupBy(F.spark_partition_id()).agg(*agg_exprs).collect()
    )
    assert (sum(row_counts), sum(checksums)) == left_df.join(
        right_df, "key", "full"
    ).agg(*agg_exprs).first()
    assert max(row_counts) < 600 * 600 / 2


def test_concatenated_chunks_match_unchunked_series(spark, awkward_folder):
    points_by_series = defaultdict(list)
    for row in (
        nest_series(spark, awkward_folder, max_points=4).orderBy("chunk").collect()
    ):
        points = points_by_series[row.industry, row.area]
        assert (
            len(points) == 4 * row.chunk and 0 < row.point_count == len(row.points) <= 4
        )
        points += row.points
    unchunked_rows = nest_series(spark, awkward_folder).collect()
    assert (
        points_by_series
        == {(row.industry, row.area): row.points for row in unchunked_rows}
        != {}
    )


def test_large_series_with_ties_is_chunked_across_partitions(spark, partitions_apart):
    df = spark.range(100_000).selectExpr(
        "string(NULL) AS area", "double(id % 3) AS y2024", "double(NULL) AS y2025"
    )
    chunks_df = nest_cells_in_chunks(df, ["area"], max_points=1000).selectExpr(
        "chunk", "size(points)", "points[0]", "points[999]", "spark_partition_id()"
    )
    chunk_ids, sizes, first_points, last_points, partition_ids = zip(
        *sorted(rows_of(chunks_df))
    )
    expected = sorted((2024, n % 3) for n in range(100_000)) + [(2025, None)] * 100_000
    assert chunk_ids == tuple(range(200)) and set(sizes) == {1000}
    assert (list(first_points), list(last_points)) == (
        expected[::1000],
        expected[999::1000],
    )
    assert max(map(partition_ids.count, partition_ids)) < 50


def test_chunking_handles_empty_input_and_rejects_zero_chunk_size(spark):
    empty_df = spark.createDataFrame([], "area string, y2024 double")
    assert nest_cells_in_chunks(empty_df, ["area"], 5).collect() == []
    with pytest.raises(ValueError, match="at least one point"):
        nest_cells_in_chunks(empty_df, ["area"], 0)
