"""Input sheet transformations: constant column removal, pivots, joins and rollups."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import run_concurrently, scratch_scope
from workhorizon.functions.aggregates import sum_skip_missing
from workhorizon.functions.text import snake_case_name
from workhorizon.operators.joins import join_computed_lookup, join_on_shared_columns
from workhorizon.operators.profile import drop_constant
from workhorizon.operators.reshape import (
    aggregate_elementwise,
    explode_years,
    per_year_array,
    pivot_years,
    year_columns,
)
from workhorizon.plans.forecast.facts import (
    CODE_LISTS,
    filter_demand_variables,
    occupation_fact,
)
from workhorizon.plans.forecast.inputs import (
    INDUSTRY_SERIES_KEYS,
    DEMAND_MEASURES,
    OCCUPATION_SERIES_KEYS,
    OPENINGS,
    SHEET_COLUMNS,
    Forecast,
    read_input,
)
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import read_table


def drop_constant_columns(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Drop constant columns from each sheet and return a profile of every column.

    Key and year columns are always kept, so single-area forecasts still work. Each result is
    registered as the temp view ``<name>_trimmed`` without copying data, and written if ``output`` is set.
    """

    def trim_sheet(name: str) -> list[dict]:
        sheet_df = read_table(spark, folder, name)
        trimmed_df, profiles = drop_constant(
            sheet_df, [*SHEET_COLUMNS[name], *year_columns(sheet_df).values()]
        )
        trimmed_df.createOrReplaceTempView(f"{name}_trimmed")
        return [{"table_name": name, **profile._asdict()} for profile in profiles]

    reports = run_concurrently(trim_sheet, SHEET_COLUMNS).values()
    if output:
        with TableFolder(spark, output).transaction() as output_tables:
            run_concurrently(
                lambda name: output_tables.replace(
                    name, spark.table(f"{name}_trimmed")
                ),
                SHEET_COLUMNS,
            )
    return spark.createDataFrame(
        pa.Table.from_pylist([row for report in reports for row in report])
    )


def pivot_measures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Pivot industry demand so that years are rows and the three measures are columns.

    A series with a duplicate measure is ambiguous, so its rows go to ``conflicting_rows`` instead.
    """
    demand_df = filter_demand_variables(
        read_input(spark, folder, "demand_industry")
    ).drop("total")
    years = year_columns(demand_df)
    measure_cols = {
        snake_case_name(variable): variable for variable in DEMAND_MEASURES.values()
    }
    output_tables = TableFolder(spark, output)
    with scratch_scope(spark), output_tables.transaction():
        series_df = output_tables.replace(
            "series",
            pivot_years(demand_df, INDUSTRY_SERIES_KEYS, measure_cols, "variable"),
        )
        conflicts_df = series_df.filter("conflict").select(*INDUSTRY_SERIES_KEYS)
        output_tables.replace(
            "conflicting_rows",
            join_computed_lookup(demand_df, conflicts_df, INDUSTRY_SERIES_KEYS, "semi"),
        )
    return explode_years(
        series_df.filter(~F.col("conflict")).drop("conflict"), years, *measure_cols
    )


def natural_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join next year's openings with current employment on their shared columns."""
    forecast = Forecast.read(
        spark, folder, ["demand_occupation", "employment_occupation"]
    )
    demand_df = forecast["demand_occupation"]
    employment_df = forecast["employment_occupation"]
    next_year_col = F.col(next(iter(year_columns(demand_df).values())))
    joined_df = join_on_shared_columns(
        demand_df.filter(F.col("variable") == OPENINGS).select(
            *OCCUPATION_SERIES_KEYS, next_year_col.alias("job_openings")
        ),
        employment_df.select(
            *OCCUPATION_SERIES_KEYS, F.col("base_value").alias("employment")
        ),
    )
    row_source = F.when(~F.col("in_right"), "demand").when(
        ~F.col("in_left"), "employment"
    )
    return joined_df.select(
        *OCCUPATION_SERIES_KEYS,
        "job_openings",
        "employment",
        row_source.otherwise("both").alias("found_in"),
    )


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each area's yearly employment in total, by broad group, by tier, and by both.

    The sheet is pre-aggregated at the finest grain, so the grouping sets expand only those sums.
    """
    forecast = Forecast.read(spark, folder, ["employment_occupation", *CODE_LISTS])
    fact_df = occupation_fact(forecast, "employment_occupation")
    years = year_columns(fact_df)
    preaggregated_df = fact_df.groupBy("area", "broad", "teer").agg(
        per_year_array(years, sum_skip_missing).alias("employment"),
        per_year_array(years, lambda value: F.count_if(value.isNull())).alias(
            "blank_cells"
        ),
    )
    # The order must match Spark's grouping IDs.
    levels = {
        "two_digit": ["broad", "teer"],
        "broad": ["broad"],
        "teer": ["teer"],
        "area": [],
    }
    grouping_sets = [["area", *level_cols] for level_cols in levels.values()]
    rollup_df = preaggregated_df.groupingSets(
        grouping_sets, "area", "broad", "teer"
    ).agg(
        F.lit(list(levels))[F.grouping_id().cast("int")].alias("level"),
        *(
            aggregate_elementwise("sum", name, len(years))
            for name in ("employment", "blank_cells")
        ),
    )
    return explode_years(rollup_df, years, "employment", "blank_cells").select(
        "level", "area", "broad", "teer", "year", "employment", "blank_cells"
    )
