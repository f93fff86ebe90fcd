"""Test data movement when saving and publishing with median orders too large to broadcast."""

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, rows_of
from workhorizon.execution import reads_alike, shuffled_once
from workhorizon.plans.dashboard import publish
from workhorizon.plans.dashboard.pages import OCCUPATION_PAGE
from workhorizon.plans.forecast.inputs import Forecast
from workhorizon.plans.forecast.preprocess import replace_results
from workhorizon.sources.folder import TableFolder


def test_only_stacked_bars_are_joined_to_median_orders(
    spark, awkward_folder, configure, writes
):
    forecast = Forecast.read(spark, awkward_folder)
    store = TableFolder(spark)
    with store.transaction():
        results = replace_results(forecast, OCCUPATION_PAGE.results, store)
        categories = results[OCCUPATION_PAGE.source].selectExpr(
            f"'{OCCUPATION_PAGE.source}' AS dataset",
            "description AS category",
            "1D AS median_value",
            "xxhash64(description) AS median_order",
        )
        median_orders = store.replace("orders", categories.dropna().distinct())
    expected = rows_of(publish.chart_rows(OCCUPATION_PAGE, results, median_orders))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    writes.clear()
    assert_rows_equal(
        publish.chart_rows(OCCUPATION_PAGE, results, median_orders), expected
    )
    assert expected and not any(
        "value" in spark.read.parquet(path).columns for path in writes
    )


def test_shuffle_output_is_reused_across_actions(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    counts = (
        spark.range(500)
        .mapInArrow(count_rows, "id bigint")
        .groupBy(F.col("id") % 7)
        .count()
    )
    with shuffled_once(counts) as shuffled_df:
        assert [len(shuffled_df.select("*").collect()) for _ in range(3)] == [7] * 3
        assert not reads_alike(shuffled_df)
    assert rows_computed.value == 500 and not shuffled_df.is_cached
