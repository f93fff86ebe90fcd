"""Column-level profiling of the inputs, including their source table and column names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from workhorizon.execution import run_concurrently
from workhorizon.functions.columns import as_column
from workhorizon.operators.reshape import union_all
from workhorizon.plans.forecast.aliases import NO_ALIASES, Aliases
from workhorizon.plans.forecast.inputs import INPUT_COLUMNS, prepare_input, read_source


def describe_inputs(
    spark: SparkSession, folder: str, aliases: Aliases = NO_ALIASES
) -> DataFrame:
    """Profile the seven inputs, returning one row per column with source names and control totals.

    ``total`` sums the values of a numeric column, or the string lengths of any other. Each table
    is scanned once. Like preprocessing, this fails on a missing table or column, or on a name
    collision.
    """

    def profile_table(name: str) -> DataFrame:
        source_table = aliases.source_table(spark, folder, name)
        source_df = read_source(spark, folder, source_table, name)
        df = aliases.rename(source_df, name)
        prepare_input(df, name)
        profiles = F.array(*map(_profile_column, df.schema, source_df.columns)).alias(
            "profiles"
        )
        lineage_cols = (
            F.lit(name).alias("table_name"),
            F.lit(source_table).alias("source_table"),
        )
        return df.agg(profiles).select(*lineage_cols, F.inline("profiles"))

    name_cols = ("table_name", "column_name", "source_table", "source_column")
    profiles_df = union_all(run_concurrently(profile_table, INPUT_COLUMNS).values())
    return profiles_df.select(*name_cols, "row_count", "null_count", "total")


def _profile_column(field: StructField, source_column: str) -> Column:
    values = as_column(field.name)
    amounts = (
        values
        if isinstance(field.dataType, NumericType)
        else F.length(values.cast("string"))
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(source_column).alias("source_column"),
        F.count("*").alias("row_count"),
        F.count_if(values.isNull()).alias("null_count"),
        F.zeroifnull(F.sum(amounts.cast("double"))).alias("total"),
    )
