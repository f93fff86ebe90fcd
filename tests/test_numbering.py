"""Tests for slice-based row numbering and exact medians: results, shuffles and writes."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from statistics import median

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, rows_of
from workhorizon.execution import materialize, reads_alike
from workhorizon.operators import selection, slicing
from workhorizon.operators.ranking import number_rows, number_small_groups


def max_partition_size(df) -> int:
    sizes = df.groupBy(F.spark_partition_id()).agg(F.count("place"), F.max("place"))
    return max(size for _, size, _ in sizes.collect())


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(3)
    choices = [
        ["hot"] * 12 + [None] * 5 + ["", "é", "z", "😀"],
        [None, "", "a", "ab", "Z", "\uffff", "😀"],
        [
            None,
            nan,
            inf,
            -inf,
            0.0,
            1e308,
            -1e308,
            0.1 + 0.2,
            0.3,
            *map(float, range(9)),
        ],
        [None, -(2**63), 2**63 - 1, 0],
        [None, *(datetime(2024, 1, 1) + timedelta(microseconds=n) for n in range(40))],
        [None, b"", b"\x00", b"\xff", b"\x7f\x01"],
    ]
    rows = [(*map(rng.choice, choices), row_id) for row_id in range(3000)]
    schema = "key string, text string, real double, whole long, at timestamp_ntz, raw binary, id int"
    return materialize(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize(
    ("keys", "order"),
    [
        ("key", "-text real"),
        ("key", "-real whole"),
        ("key text", "at"),
        ("", "raw -whole -at"),
    ],
)
def test_sliced_numbering_matches_window_numbering(mixed, configure, keys, order):
    configure("spark.sql.shuffle.partitions", "23")
    args = mixed, keys.split(), [*order.split(), "id"], "place", "size"
    numbered = number_rows(*args)
    expected = number_small_groups(*args)
    assert numbered.columns == expected.columns
    assert_rows_equal(
        numbered.select("id", "place", "size"), rows_of(expected["id", "place", "size"])
    )
    assert max_partition_size(numbered) < 900


def test_full_rows_are_shuffled_once_and_not_materialized(spark, writes, capsys):
    cells = spark.range(90_000).selectExpr("id % 30000 AS series", "sqrt(id) AS value")
    sums = cells.groupBy("series").agg(F.sum("value").alias("value"))
    skewed_df = sums.selectExpr("if(series % 3 = 0, series, -1) AS key", "value")
    numbered = number_rows(skewed_df, ["key"], ["-value"], "place")
    numbered.explain()
    assert capsys.readouterr().out.count("Exchange") == 2 and not writes
    assert max_partition_size(numbered) < 8000
    hot_key_stats = numbered.filter("key = -1").agg(
        F.count_distinct("place"), F.max("place")
    )
    assert hot_key_stats.first() == (20_000, 20_000)


def test_bounds_and_offsets_evaluate_only_sort_keys(spark):
    df = spark.range(5000).selectExpr("id", "string(raise_error(string(id))) AS costly")
    assert (
        number_rows(df, [], ["-id"], "place").filter("id + place <> 5000").count() == 0
    )


def test_shuffled_rows_with_equal_sort_keys_are_split_across_partitions(spark):
    tied_df = spark.range(40_000).repartition(5).selectExpr("id", "1D AS value")
    numbered = number_rows(tied_df, [], ["value"], "place")
    assert numbered.agg(F.count_distinct("place"), F.max("place")).first() == (
        40_000,
        40_000,
    )
    assert max_partition_size(numbered) < 10_000


def test_reads_are_repeatable_only_without_shuffle(spark):
    df, lookup = spark.range(9), spark.range(3)
    assert reads_alike(df.filter("id > 1").join(F.broadcast(lookup), "id", "left"))
    assert not any(map(reads_alike, [df.repartition(2), df.groupBy("id").count()]))


def test_numbering_raises_when_sort_keys_change_between_reads(spark, monkeypatch):
    count_slices = slicing._count_slices
    monkeypatch.setattr(
        slicing,
        "_count_slices",
        lambda df, bounds: count_slices(df.filter("id <> 7"), bounds),
    )
    with pytest.raises(SparkRuntimeException, match="the sort keys changed"):
        number_rows(spark.range(1000), [], ["id"], "place").collect()


@pytest.fixture(scope="module")
def large_groups():
    rng = random.Random(5)
    samples = [rng.lognormvariate(0, 3) for _ in range(30_001)]
    return {
        "odd count": samples,
        "even count": samples[1:],
        "tie in the middle": samples[:2000] + [1.0] * 20_000,
        "between two ties": [1.0, 4.0] * 5000,
        "tie just below the middle": [0.0] * 4999 + samples[:5001],
        "tie at the low end": [-inf] * 900 + samples[:800],
        "tie at the high end": [inf] * 801 + samples[:800],
        "ascending": [float(n) for n in range(4000)],
        None: samples[:513],
        "small": [3.0, 1.0],
    }


@pytest.fixture(scope="module")
def grouped_values(spark, large_groups):
    rows = [
        (key, x) for key, values in large_groups.items() for x in [*values, None, nan]
    ]
    return materialize(spark.createDataFrame(rows, "key string, _value double"))


@pytest.mark.parametrize("max_sorted", [selection.MAX_BRACKETED, 6])
def test_median_is_exact_for_skewed_and_tied_groups(
    grouped_values, large_groups, max_sorted, either_join
):
    medians = selection.exact_median(
        grouped_values, ["key"], "_value", "middle", max_sorted
    )
    assert dict(medians.collect()) == {
        key: median(values) for key, values in large_groups.items()
    }


def test_median_bracket_is_narrow_and_values_are_not_materialized(spark, writes):
    df = spark.range(400_000).selectExpr("id % 2 AS key", "double(hash(id)) AS _value")
    bracketed = selection.bracket_medians(df, ["key"], max_inside=300)
    sizes = (
        bracketed.filter("_value BETWEEN _low AND _high")
        .groupBy("key")
        .count()
        .collect()
    )
    assert len(sizes) == 2 and all(2 <= size <= 300 for _, size in sizes)
    assert [spark.read.parquet(path).count() for path in writes] == [2, 2]
