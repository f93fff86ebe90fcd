"""Read and validate the seven forecast inputs, and define their shared constants."""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import run_concurrently
from workhorizon.functions.columns import as_column
from workhorizon.functions.text import number_as_text, spell_ampersands
from workhorizon.operators.reshape import clean_names, year_columns
from workhorizon.plans.forecast.aliases import NO_ALIASES, Aliases
from workhorizon.sources.files import SharedPath
from workhorizon.sources.lookups import read_lookup_csv
from workhorizon.sources.tables import InputError, read_table, require_columns

# The area whose rows are the total of all the others. Jobs that need it take it as an argument.
TOTAL_AREA = "Orvandia"

# Demand variable names as they appear in the source sheets, keyed by output column.
EXPANSION = "Expansion Demand"
REPLACEMENT = "Replacement Demand"
OPENINGS = "Job Openings"
DEMAND_COMPONENTS = {"expansion": EXPANSION, "replacement": REPLACEMENT}
DEMAND_MEASURES = {**DEMAND_COMPONENTS, "job_openings": OPENINGS}

# Required columns for each input. Sheets also need at least one year column.
SHEET_COLUMNS = {
    "demand_occupation": ("noc", "description", "variable", "geographic_area"),
    "demand_industry": ("industry", "variable", "geographic_area"),
    "employment_occupation": ("noc", "description", "geographic_area"),
    "employment_industry": ("industry", "geographic_area"),
}
LOOKUP_COLUMNS = {
    "noc_broad": ("broad_num", "broad"),
    "noc_teer": ("teer_num", "teer"),
    "industry_mapping": ("industry_name", "aggregate_industry"),
}
INPUT_COLUMNS = {**SHEET_COLUMNS, **LOOKUP_COLUMNS}

DEMAND_SHEETS = ("demand_occupation", "demand_industry")
INDUSTRY_SHEETS = ("demand_industry", "employment_industry")
OCCUPATION_SHEETS = ("demand_occupation", "employment_occupation")

OCCUPATION_SERIES_KEYS = ("noc", "description", "area")
INDUSTRY_SERIES_KEYS = ("industry", "area")


def prepare_input(df: DataFrame, name: str) -> DataFrame:
    """Validate an input and normalize it to the schema that all jobs expect.

    Sheets stay in wide format and gain ``area``, the normalized geographic area name. Demand
    sheets also gain the horizon ``total``, which is null if any year is null. Employment sheets
    gain ``base_year``, ``span``, ``base_value`` and ``final_value``.
    """
    df = require_columns(clean_names(df), name, INPUT_COLUMNS[name])
    dtypes = dict(df.dtypes)
    if name in LOOKUP_COLUMNS:
        string_columns = (
            c if dtypes[c] == "string" else number_as_text(c).alias(c)
            for c in LOOKUP_COLUMNS[name]
        )
        return df.select(*string_columns)
    years = year_columns(df)
    if not years:
        raise InputError(f"{name} has no year columns, such as y2025")
    year_casts = {
        c: as_column(c).try_cast("double")
        for c in years.values()
        if dtypes[c] != "double"
    }
    sheet_df = df.withColumns(
        {**year_casts, "area": spell_ampersands("geographic_area")}
    )
    if name in DEMAND_SHEETS:
        return sheet_df.withColumn(
            "total", reduce(operator.add, map(as_column, years.values()))
        )
    base_year, final_year = min(years), max(years)
    return sheet_df.withColumns(
        {
            "base_year": F.lit(base_year),
            "span": F.lit(final_year - base_year),
            "base_value": as_column(years[base_year]),
            "final_value": as_column(years[final_year]),
        }
    )


def read_source(spark: SparkSession, folder: str, source: str, name: str) -> DataFrame:
    """Read an input's raw source table. A manually maintained lookup may be ``<source>.csv``."""
    csv_path = f"{folder}/{source}.csv"
    if name in LOOKUP_COLUMNS and SharedPath(spark, csv_path).exists():
        return read_lookup_csv(spark, csv_path)
    return read_table(spark, folder, source)


def read_input(
    spark: SparkSession, folder: str, name: str, aliases: Aliases = NO_ALIASES
) -> DataFrame:
    """Read, validate and normalize one sheet or lookup table."""
    raw_df = read_source(spark, folder, aliases.source_table(spark, folder, name), name)
    return prepare_input(aliases.rename(raw_df, name), name)


@dataclass(frozen=True)
class Forecast:
    """Prepared input tables, keyed by name. Each job receives only the inputs it reads.

    ``scope`` lists the columns that identify independent forecasts within the same tables, such
    as a release number. Labels, matches, totals and ranks are always computed within one scope.
    ``matches`` optionally holds precomputed industry name matches, to avoid recomputing them.
    """

    tables: Mapping[str, DataFrame]
    scope: tuple[str, ...] = ()
    matches: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        names: Iterable[str] = INPUT_COLUMNS,
        aliases: Aliases = NO_ALIASES,
    ) -> "Forecast":
        read = partial(read_input, spark, folder, aliases=aliases)
        return cls(run_concurrently(read, dict.fromkeys(names)))

    @classmethod
    def of(cls, **tables: DataFrame) -> "Forecast":
        """Create a forecast from raw DataFrames, validating and normalizing each one."""
        return cls({name: prepare_input(df, name) for name, df in tables.items()})

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def only(self, names: Iterable[str]) -> "Forecast":
        return replace(self, tables={name: self[name] for name in names})

    def using(self, name: str, df: DataFrame) -> "Forecast":
        """Return a copy of the forecast with one input replaced."""
        return Forecast({**self.tables, name: prepare_input(df, name)}, self.scope)

    def within(self, area: str, sheets: Iterable[str]) -> "Forecast":
        """Return a copy of the forecast with the given sheets filtered to one area."""
        # Raw and normalized names agree up to the first "and". Unlike the equality filter, this
        # prefix filter can be pushed down to the scan.
        has_prefix = F.col("geographic_area").startswith(area.partition("and")[0])
        filtered_tables = {
            name: self[name].filter(has_prefix & (F.col("area") == area))
            for name in sheets
        }
        return replace(self, tables={**self.tables, **filtered_tables})
