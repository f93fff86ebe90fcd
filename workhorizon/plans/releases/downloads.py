"""Read raw release files, select their latest versions and decode their contents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.operators.joins import join_computed_lookup
from workhorizon.plans.forecast.inputs import (
    INPUT_COLUMNS,
    LOOKUP_COLUMNS,
    SHEET_COLUMNS,
)
from workhorizon.sources.lookups import read_code_lists
from workhorizon.sources.tables import read_table, require_columns
from workhorizon.sources.workbooks import read_year_rows

# Downloaded sheets have three title rows above the header.
HEADER_ROW = 4
TEXT_FIELDS = ("noc", "description", "industry", "variable", "geographic_area")

FILE_COLUMNS = ("file_id", "release_id", "file_name", "received_at")
WORKBOOK_FILES = {f"{name}.xlsx": name for name in SHEET_COLUMNS}
LOOKUP_FILES = {f"{name}.csv": name for name in LOOKUP_COLUMNS}
EXPECTED_FILES = dict(sorted({**WORKBOOK_FILES, **LOOKUP_FILES}.items()))


def read_release_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``release_files`` table, which has one row per received file version."""
    columns = [*FILE_COLUMNS, "content"]
    df = read_table(spark, folder, "release_files")
    return require_columns(df, "release_files", columns).select(*columns)


def scan_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Load files at ``<path>/<release number>/<file name>`` with the ``release_files`` schema.

    Files in non-numeric folders are assigned to release 0. An overwritten file gets a new ID and
    is treated as a new version.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    # Derive the release from file metadata so that filters on it prune files without opening them.
    release_id = F.regexp_extract(
        "_metadata.file_path", r"/([0-9]+)/[^/]*$", 1
    ).try_cast("bigint")
    return files.select(
        F.xxhash64("path", "modificationTime", "length").alias("file_id"),
        F.zeroifnull(release_id).alias("release_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "content",
    )


def arrival_order() -> Column:
    """Return a sort key that orders file versions by arrival time, then by file ID."""
    return F.struct("received_at", "file_id")


def get_latest_file_ids(files: DataFrame) -> DataFrame:
    """Return each release's sorted ``file_ids`` for the latest version of its expected files."""
    expected_name = F.when(F.col("file_name").isin(*EXPECTED_FILES), F.col("file_name"))
    latest = files.groupBy("release_id", expected_name.alias("name")).agg(
        F.max(arrival_order()).alias("last")
    )
    file_id = F.when(F.col("name").isNotNull(), F.col("last.file_id"))
    return latest.groupBy("release_id").agg(
        F.array_sort(F.collect_list(file_id)).alias("file_ids")
    )


def select_release_files(files: DataFrame, releases: DataFrame) -> DataFrame:
    """Filter to the files listed by :func:`get_latest_file_ids`, which reads only metadata."""
    file_ids = releases.select(F.explode("file_ids").alias("file_id"))
    return join_computed_lookup(files, file_ids, ["file_id"], "left_semi")


def required_columns() -> Column:
    """Look up a file's required columns by its file name."""
    column_lists = [list(INPUT_COLUMNS[name]) for name in EXPECTED_FILES.values()]
    columns_by_file = F.map_from_arrays(
        F.lit(list(EXPECTED_FILES)), F.lit(column_lists)
    )
    return F.try_element_at(columns_by_file, "file_name")


def filter_workbook_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("file_name").endswith(".xlsx"))


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode the workbook files into sheet rows; see :func:`read_year_rows`."""
    return read_year_rows(filter_workbook_files(files), TEXT_FIELDS, HEADER_ROW)


def decode_lookups(files: DataFrame) -> DataFrame:
    """Decode the lookup files into records; see :func:`read_code_lists`."""
    lookups = files.filter(F.col("file_name").isin(*LOOKUP_FILES))
    required_cols = required_columns()
    return read_code_lists(lookups, required_cols[0], required_cols[1])
