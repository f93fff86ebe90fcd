"""Input validation rules that a release must pass before its results are computed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.functions.text import spell_ampersands
from workhorizon.operators.reshape import union_all
from workhorizon.plans.releases.downloads import (
    EXPECTED_FILES,
    WORKBOOK_FILES,
    select_release_files,
    decode_lookups,
    decode_workbooks,
    get_latest_file_ids,
    required_columns,
    read_release_files,
)

# Demand covers the ten years after the base year, for the total area and its seven regions.
HORIZON_YEARS = 10
AREA_COUNT = 8


def compute_release_status(
    releases: DataFrame, sheet_rows: DataFrame, lookup_records: DataFrame
) -> DataFrame:
    """Return each release's ``status``: the first check that its decoded files fail, or ``ok``.

    ``reason`` is a human-readable error message that names the invalid files where applicable.
    """
    lookups = lookup_records.filter(
        F.coalesce(F.col("record_number") == 1, F.lit(True))
    )
    files = union_all(
        [
            releases.select("release_id"),
            lookups.select("release_id", "file_name", "problem", "lacks"),
            _summarize_workbooks(sheet_rows),
        ]
    )
    missing_columns_message = F.concat(
        "file_name", F.lit(" lacks "), F.array_join("lacks", ", ")
    )
    summaries = files.groupBy("release_id").agg(
        F.count("file_name").cast("int").alias("files_present"),
        F.array_except(F.lit(list(EXPECTED_FILES)), F.collect_list("file_name")).alias(
            "absent"
        ),
        F.collect_list(F.concat("file_name", F.lit(" is "), "problem")).alias(
            "unreadable"
        ),
        F.collect_list(F.when(F.size("lacks") > 0, missing_columns_message)).alias(
            "incomplete"
        ),
        F.collect_list("base_year").alias("base_years"),
        F.collect_set("areas").alias("area_lists"),
    )
    base_year = F.get("base_years", 0)
    same_years = F.col("base_years") == F.array_repeat(base_year, len(WORKBOOK_FILES))
    same_areas = (F.size("area_lists") == 1) & (
        F.size(F.get("area_lists", 0)) == AREA_COUNT
    )
    errors = {
        "missing_file": F.transform(
            "absent", lambda name: F.concat(name, F.lit(" is missing"))
        ),
        "unreadable_file": F.col("unreadable"),
        "missing_column": F.col("incomplete"),
        "bad_years": F.when(
            ~same_years, F.lit([f"no common {HORIZON_YEARS}-year horizon"])
        ),
        "bad_areas": F.when(
            ~same_areas, F.lit([f"not the same {AREA_COUNT} areas throughout"])
        ),
    }
    has_errors = {status: F.size(messages) > 0 for status, messages in errors.items()}
    status = F.coalesce(
        *(F.when(has_errors[name], name) for name in errors), F.lit("ok")
    )
    reasons = F.coalesce(
        *(F.when(has_errors[name], messages) for name, messages in errors.items())
    )
    return summaries.withColumn("status", status).select(
        "release_id",
        "status",
        "files_present",
        F.when(F.col("status") == "ok", base_year).alias("base_year"),
        F.array_join(F.array_sort(reasons), "; ").alias("reason"),
    )


def _summarize_workbooks(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per workbook: missing columns, areas, and base year if its years are valid."""
    # One extra area is enough to fail validation, so truncate the array to AREA_COUNT + 1.
    areas = F.array_sort(F.collect_set(spell_ampersands("geographic_area")))
    summaries = sheet_rows.groupBy(
        "release_id", "file_name", "problem", "found", "years"
    ).agg(F.slice(areas, 1, AREA_COUNT + 1).alias("areas"))
    expected_columns = F.array_append(required_columns(), "year columns")
    actual_columns = F.array_append(
        "found", F.when(F.size("years") > 0, "year columns")
    )
    last_year = F.array_max("years")
    base_year = last_year - HORIZON_YEARS
    first_year = base_year + F.col("file_name").startswith("demand").cast("int")
    return summaries.select(
        "release_id",
        "file_name",
        "problem",
        F.array_except(expected_columns, actual_columns).alias("lacks"),
        F.when(F.col("years") == F.sequence(first_year, last_year), base_year).alias(
            "base_year"
        ),
        "areas",
    )


def validate_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Check each release for seven readable files, required columns, ten years and eight areas."""
    files = read_release_files(spark, folder)
    releases = get_latest_file_ids(files)
    latest_files = select_release_files(files, releases)
    return compute_release_status(
        releases, decode_workbooks(latest_files), decode_lookups(latest_files)
    ).drop("reason")
