"""Streaming jobs that incrementally aggregate sheet rows into group totals."""

from pyspark.sql import DataFrame, SparkSession

from workhorizon.execution import materialize
from workhorizon.functions.aggregates import sum_skip_missing
from workhorizon.operators.joins import unmatched_lookup_entries
from workhorizon.operators.reshape import unpivot_years, year_columns
from workhorizon.plans.forecast import measures
from workhorizon.plans.forecast.facts import (
    classify_industries,
    classify_occupations,
    horizon_demand,
    match_industries,
    roll_up_fact,
)
from workhorizon.plans.forecast.inputs import (
    INDUSTRY_SERIES_KEYS,
    OCCUPATION_SERIES_KEYS,
    Forecast,
    prepare_input,
    read_input,
)
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import stream_table
from workhorizon.streaming.runner import run_streaming_query


def _read_sheet_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return prepare_input(stream_table(spark, folder, table_name), table_name)


def stream_openings_by_broad(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``openings`` with job openings and their components per area and broad group.

    A late row with a blank cell invalidates its whole series, so streaming state holds per-series
    totals and the groups affected by a batch are recomputed from the ``series`` table. That table
    is bucketed by group, so a small batch only reads a small part of it.
    """
    group_cols = ["area", "broad"]
    noc_lookup = Forecast.read(spark, folder, ["noc_broad"])
    sink = TableFolder(spark, output)

    def write_batch(batch_df: DataFrame) -> None:
        classified_df = classify_occupations(batch_df, noc_lookup)
        upserted_df = sink.upsert(
            "series",
            classified_df,
            [*OCCUPATION_SERIES_KEYS, "broad"],
            bucket_by=group_cols,
        )
        affected_groups_df = materialize(upserted_df.select(*group_cols).distinct())
        sink.upsert(
            "openings",
            roll_up_fact(sink.read("series", only=affected_groups_df), group_cols),
            group_cols,
        )

    sheet_df = _read_sheet_stream(spark, folder, "demand_occupation")
    run_streaming_query(
        horizon_demand(sheet_df, OCCUPATION_SERIES_KEYS), sink, write_batch, interval
    )
    openings_df = measures.openings(sink.read("openings"))
    return openings_df.select(*group_cols, "component", "value", "job_openings")


def stream_sector_employment(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``sectors`` with yearly employment per area and sector, tolerating misspelled names.

    Each distinct industry name is matched once, when first seen, and cached in ``matches``. Each
    batch's sums are then added to the running totals of the affected groups.
    """
    group_cols = ["area", "aggregate_industry"]
    mapping_df = read_input(spark, folder, "industry_mapping")
    sheet_df = _read_sheet_stream(spark, folder, "employment_industry")
    year_cols = list(year_columns(sheet_df).values())
    yearly_sums = [sum_skip_missing(name).alias(name) for name in year_cols]
    sink = TableFolder(spark, output)

    def match_new_industry_names(series_df: DataFrame) -> None:
        names_df = series_df.select("industry").distinct()
        if "matches" in sink:
            known_names_df = sink.read("matches").selectExpr(
                "source_industry AS industry"
            )
            names_df = unmatched_lookup_entries(names_df, known_names_df, ["industry"])
            if names_df.isEmpty():
                return
        forecast = Forecast(
            {"employment_industry": names_df, "industry_mapping": mapping_df}
        )
        sink.append(
            "matches", classify_industries(names_df, match_industries(forecast))
        )

    def write_batch(batch_df: DataFrame) -> None:
        series_df = materialize(
            batch_df.groupBy(*INDUSTRY_SERIES_KEYS).agg(*yearly_sums)
        )
        match_new_industry_names(series_df)
        sums_df = classify_industries(series_df, sink.read("matches")).select(
            *group_cols, *year_cols
        )
        if "sectors" in sink:
            affected_groups_df = materialize(sums_df.select(*group_cols).distinct())
            sums_df = sums_df.unionByName(sink.read("sectors", only=affected_groups_df))
        sink.upsert(
            "sectors", sums_df.groupBy(*group_cols).agg(*yearly_sums), group_cols
        )

    run_streaming_query(
        sheet_df.select(*INDUSTRY_SERIES_KEYS, *year_cols), sink, write_batch, interval
    )
    return unpivot_years(sink.read("sectors"), group_cols).withColumnRenamed(
        "value", "employment"
    )
