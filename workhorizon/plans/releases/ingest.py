"""Ingest raw downloads into tables. Invalid files are quarantined and never fail a job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import (
    materialize,
    run_concurrently,
    scratch_scope,
    ensure_parallelism,
)
from workhorizon.functions.text import snake_case
from workhorizon.plans.releases.downloads import (
    FILE_COLUMNS,
    HEADER_ROW,
    TEXT_FIELDS,
    decode_lookups,
    decode_workbooks,
    read_release_files,
    filter_workbook_files,
)
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.workbooks import is_year, read_blocks


def unpivot_years(sheet_rows: DataFrame) -> DataFrame:
    """Unpivot decoded sheet rows into one row per year column."""
    return (
        sheet_rows.filter(F.col("sheet_row").isNotNull())
        .select("*", F.inline(F.arrays_zip("years", "values")).alias("year", "value"))
        .select(
            "file_id",
            "sheet_row",
            "year",
            "release_id",
            "file_name",
            *TEXT_FIELDS,
            "value"
        )
    )


def get_invalid_files(decoded: DataFrame) -> DataFrame:
    """Return the files that have a decoding error, with the ``reason``."""
    rejected = decoded.filter(F.col("problem").isNotNull())
    return rejected.select(*FILE_COLUMNS, F.col("problem").alias("reason"))


def ingest_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Decode every workbook into the table ``cells``; unreadable ones go to ``bad_workbooks``."""
    output_folder = TableFolder(spark, output)
    with scratch_scope(spark), output_folder.transaction():
        decoded = decode_workbooks(read_release_files(spark, folder))
        tables = {
            "cells": unpivot_years(decoded),
            "bad_workbooks": get_invalid_files(decoded),
        }
        run_concurrently(lambda name: output_folder.replace(name, tables[name]), tables)
    return output_folder.read("cells")


def ingest_lookup_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Decode every CSV lookup into the table ``lookups``; invalid ones go to ``bad_lookups``."""
    missing_cols_message = F.concat(
        F.lit("lacks the column(s) "), F.array_join("lacks", ", ")
    )
    error = F.coalesce("problem", F.when(F.size("lacks") > 0, missing_cols_message))
    output_folder = TableFolder(spark, output)
    with scratch_scope(spark), output_folder.transaction():
        decoded = materialize(decode_lookups(read_release_files(spark, folder)))
        tables = {
            "lookups": decoded.filter(F.col("record_number").isNotNull()).select(
                "file_id", "record_number", "release_id", "file_name", "code", "label"
            ),
            "bad_lookups": get_invalid_files(decoded.withColumn("problem", error)),
        }
        run_concurrently(lambda name: output_folder.replace(name, tables[name]), tables)
    return output_folder.read("lookups")


def extract_header_names(files: DataFrame) -> DataFrame:
    """Return one row per header cell of each readable workbook, with its snake_case name.

    Year headers are left unchanged. As in :func:`clean_names`, duplicate names within a file get
    a numeric suffix starting at 2, and suffixing repeats until all names are unique.
    """
    blocks = read_blocks(
        ensure_parallelism(files.select("file_id", "content")),
        HEADER_ROW,
        with_rows=False,
    )
    names = F.transform(
        "headers", lambda raw: F.when(is_year(raw), raw).otherwise(snake_case(raw))
    )
    names = F.zip_with(
        "headers", names, lambda raw, name: F.when(raw.isNotNull(), name)
    )
    return (
        blocks.withColumn(
            "names",
            F.aggregate("headers", names, lambda acc, _: _suffix_duplicate_names(acc)),
        )
        .select(
            "file_id", "names", F.posexplode("headers").alias("index", "raw_header")
        )
        .filter(F.col("raw_header").isNotNull())
        .select(
            "file_id",
            (F.col("index") + 1).alias("column_number"),
            "raw_header",
            is_year(F.col("raw_header")).alias("is_year"),
            F.col("names")[F.col("index")].alias("clean_name"),
        )
    )


def _suffix_duplicate_names(names: Column) -> Column:
    """Append the occurrence number to repeated names in one pass; a no-op if all are unique."""

    def add_suffix(name: Column, index: Column) -> Column:
        occurrence = F.size(
            F.filter(F.slice(names, 1, index + 1), lambda other: other == name)
        )
        return F.when(occurrence > 1, F.concat_ws("_", name, occurrence)).otherwise(
            name
        )

    non_null_names = F.array_compact(names)
    are_unique = F.size(F.array_distinct(non_null_names)) == F.size(non_null_names)
    return F.when(are_unique, names).otherwise(F.transform(names, add_suffix))


def clean_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize every workbook's raw headers to snake_case and flag the year columns."""
    return extract_header_names(
        filter_workbook_files(read_release_files(spark, folder))
    )
