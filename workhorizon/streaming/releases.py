"""Streaming jobs that ingest release files and track release readiness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import run_concurrently
from workhorizon.functions.aggregates import sum_skip_missing
from workhorizon.operators.joins import join_lookup
from workhorizon.operators.reshape import union_all
from workhorizon.plans.releases.downloads import (
    EXPECTED_FILES,
    FILE_COLUMNS,
    arrival_order,
    decode_workbooks,
    filter_workbook_files,
)
from workhorizon.plans.releases.ingest import get_invalid_files, unpivot_years
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import stream_table
from workhorizon.streaming.runner import run_streaming_query


def stream_workbook_landing(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Decode incoming workbooks, keep the latest readable version of each, and count its cells.

    ``landed`` tracks the current versions, ``cells`` stores their cells, and unreadable files go
    to ``bad_workbooks``. A version that arrives after a newer one is discarded.
    """
    key_cols = ["release_id", "file_name"]
    order_cols = ["received_at", "file_id"]
    sink = TableFolder(spark, output)

    def write_batch(batch_df: DataFrame) -> None:
        decoded_df = decode_workbooks(batch_df)
        valid_df = decoded_df.filter(F.col("problem").isNull()).select(
            *key_cols, *order_cols
        )
        existing_dfs = (
            [sink.read("landed", valid_df.select(*key_cols))]
            if "landed" in sink
            else []
        )
        latest_df = (
            union_all([valid_df, *existing_dfs])
            .groupBy(*key_cols)
            .agg(F.max(arrival_order()).alias("copy"))
        )
        landed_df = sink.upsert(
            "landed", latest_df.select(*key_cols, "copy.*"), key_cols
        )
        current_df = join_lookup(
            decoded_df, landed_df.select("file_id"), ["file_id"], "left_semi"
        )
        writes = [
            lambda: sink.append(
                "cells", unpivot_years(current_df), ("landed", ["file_id"])
            ),
            lambda: sink.append("bad_workbooks", get_invalid_files(decoded_df)),
        ]
        run_concurrently(lambda write: write(), writes)

    files_df = filter_workbook_files(stream_table(spark, folder, "release_files"))
    run_streaming_query(
        files_df.select(*FILE_COLUMNS, "content"), sink, write_batch, interval
    )
    counts_df = (
        sink.read("cells")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("cell_count"),
            F.count_if(F.col("value").isNull()).alias("blank_count"),
            sum_skip_missing("value").alias("value_sum"),
        )
    )
    landed_df = sink.read("landed").join(counts_df, "file_id", "left")
    return landed_df.select(*key_cols, *counts_df.columns).fillna(0)


def stream_release_readiness(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``readiness`` with each release's missing files and the file that completed it.

    State per release tracks the first arrival of each of the seven files; resends do not grow it.
    """
    file_name = F.col("file_name")
    expected_names = F.lit(list(EXPECTED_FILES))
    first_arrivals = (
        F.min(F.when(file_name == expected, arrival_order()))
        for expected in EXPECTED_FILES
    )
    missing_files = F.filter(
        expected_names, lambda _, index: F.col("firsts")[index].isNull()
    )
    readiness_df = (
        stream_table(spark, folder, "release_files")
        .groupBy("release_id")
        .agg(
            F.array(*first_arrivals).alias("firsts"),
            F.count_if(file_name.isin(*EXPECTED_FILES)).alias("copies"),
        )
        .select(
            "release_id",
            F.array_join(missing_files, ",").alias("missing_files"),
            (F.col("copies") - F.size(expected_names) + F.size(missing_files)).alias(
                "resent_count"
            ),
            F.when(F.size(missing_files) == 0, F.array_max("firsts")["file_id"]).alias(
                "completed_by"
            ),
        )
    )
    sink = TableFolder(spark, output)
    key_cols = ["release_id"]
    run_streaming_query(
        readiness_df, sink, lambda df: sink.upsert("readiness", df, key_cols), interval
    )
    return sink.read("readiness")
