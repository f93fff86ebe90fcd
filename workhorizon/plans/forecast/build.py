"""Compute any set of results from a forecast, reusing shared intermediate DataFrames."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize, run_concurrently
from workhorizon.functions.text import unite
from workhorizon.operators.ranking import number_rows, number_small_groups
from workhorizon.plans.forecast.facts import (
    CLASSIFICATION_COLUMNS,
    build_facts,
    roll_up_fact,
)
from workhorizon.plans.forecast.inputs import (
    DEMAND_SHEETS,
    INDUSTRY_SHEETS,
    OCCUPATION_SHEETS,
    Forecast,
)
from workhorizon.plans.forecast.results import (
    REGION_LINK,
    RESULTS,
    ResultSpec,
    get_required_inputs,
)

ResultFinalizer = Callable[[ResultSpec, DataFrame], DataFrame]


def map_results(
    forecast: Forecast, results: Sequence[ResultSpec], finalize: ResultFinalizer
) -> dict[str, DataFrame]:
    """Apply ``finalize`` to each result's unordered rows and return the outputs by result name.

    Occupation and industry results share no inputs, so they are built concurrently.
    """

    def build_subject_results(sheets: Sequence[str]) -> Mapping[ResultSpec, DataFrame]:
        subject_specs = [result for result in results if result.sheet in sheets]
        facts = build_facts(forecast.only(get_required_inputs(subject_specs)))

        def build_sheet_results(sheet: str) -> Mapping[ResultSpec, DataFrame]:
            sheet_specs = [result for result in subject_specs if result.sheet == sheet]
            return _map_fact_results(
                facts[sheet], sheet_specs, forecast.scope, finalize
            )

        return ChainMap(*run_concurrently(build_sheet_results, facts).values())

    tables = ChainMap(
        *run_concurrently(
            build_subject_results, [OCCUPATION_SHEETS, INDUSTRY_SHEETS]
        ).values()
    )
    return {result.name: tables[result] for result in results}


def _map_fact_results(
    fact_df: DataFrame,
    specs: Sequence[ResultSpec],
    scope: Sequence[str],
    finalize: ResultFinalizer,
) -> Mapping[ResultSpec, DataFrame]:
    """Build the results of one fact table, materializing shared aggregations once."""
    sheet = specs[0].sheet
    rollup_count = sum(result.grain is not None for result in specs)
    if sheet in DEMAND_SHEETS and 0 < rollup_count < len(specs):
        fact_df = materialize(fact_df)
    rollup_df = fact_df
    if rollup_count > 1:
        classification_columns = [
            name for name in CLASSIFICATION_COLUMNS if name in fact_df.columns
        ]
        rollup_df = materialize(
            roll_up_fact(fact_df, [*scope, "area", *classification_columns])
        )
        if sheet in OCCUPATION_SHEETS:
            # The code lists bound the rows per area, so aggregation and ranking can share a shuffle.
            rollup_df = rollup_df.repartition(*scope, "area")

    def build_result(result: ResultSpec) -> DataFrame:
        df = (
            fact_df
            if result.grain is None
            else roll_up_fact(rollup_df, [*scope, "area", *result.grain])
        )
        return finalize(result, result.measure(df, scope))

    return run_concurrently(build_result, specs)


def in_chart_order(
    result: ResultSpec, rows: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add each row's chart ``position`` within its area and select the result's output columns."""
    # Group sizes are bounded by the code lists on the region page, and by the workbook for a release.
    add_row_numbers = (
        number_small_groups if result.link == REGION_LINK or scope else number_rows
    )
    numbered_df = add_row_numbers(
        rows, [*scope, "area"], result.order.split(), "position"
    )
    derived_columns = {"position": F.col("position").cast("int")}
    columns = result.columns.split()
    if "two_digit" in columns:
        derived_columns["two_digit"] = unite("broad", "teer")
    return numbered_df.withColumns(derived_columns).select(*scope, *columns)


def build_results(
    forecast: Forecast, results: Sequence[ResultSpec] = RESULTS
) -> dict[str, DataFrame]:
    """Build the final result tables, keyed by result name."""
    return map_results(forecast, results, partial(in_chart_order, scope=forecast.scope))
