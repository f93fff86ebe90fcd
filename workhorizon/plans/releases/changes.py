"""Change detection between consecutive versions of the same workbook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.functions.text import spell_ampersands
from workhorizon.operators.joins import join_computed_lookup
from workhorizon.operators.ranking import number_rows
from workhorizon.plans.releases.downloads import (
    FILE_COLUMNS,
    decode_workbooks,
    read_release_files,
    filter_workbook_files,
)

WORKBOOK_KEYS = ("release_id", "file_name")
FIGURE_KEYS = ("noc", "description", "industry", "variable", "area", "year")


def find_changed_figures(files: DataFrame) -> DataFrame:
    """Return the values that differ between consecutive readable versions of each workbook.

    Only workbooks received more than once are decoded. Both versions are compared in a single
    aggregation, which also sums duplicate rows.
    """
    workbooks = filter_workbook_files(files)
    resent_keys = (
        workbooks.groupBy(*WORKBOOK_KEYS).count().filter("count > 1").drop("count")
    )
    decoded = decode_workbooks(
        join_computed_lookup(workbooks, resent_keys, WORKBOOK_KEYS, "left_semi")
    )
    valid_files = (
        decoded.filter(F.col("problem").isNull()).select(*FILE_COLUMNS).distinct()
    )
    versioned_rows = join_computed_lookup(
        decoded.filter(F.col("sheet_row").isNotNull()),
        _pair_consecutive_versions(valid_files),
        ["file_id"],
        "inner",
    )
    return (
        versioned_rows.withColumn("area", spell_ampersands("geographic_area"))
        .select("*", F.inline(F.arrays_zip("years", "values")).alias("year", "value"))
        .groupBy("new_id", "old_id", *FIGURE_KEYS)
        .agg(
            F.sum(F.when(F.col("file_id") == F.col("old_id"), F.col("value"))).alias(
                "old_value"
            ),
            F.sum(F.when(F.col("file_id") == F.col("new_id"), F.col("value"))).alias(
                "new_value"
            ),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .withColumnsRenamed({"new_id": "file_id", "old_id": "previous_file_id"})
    )


def _pair_consecutive_versions(files: DataFrame) -> DataFrame:
    """Pair consecutive versions as ``old_id`` and ``new_id``, with a row for each ``file_id``."""
    numbered = number_rows(
        materialize(files), WORKBOOK_KEYS, ["received_at", "file_id"], "copy"
    )
    new_version = F.col("step")
    version = F.col("copy")
    return (
        numbered.withColumn("step", F.explode(F.array(version, version + 1)))
        .groupBy(*WORKBOOK_KEYS, "step")
        .agg(
            F.max(F.when(version < new_version, F.col("file_id"))).alias("old_id"),
            F.max(F.when(version == new_version, F.col("file_id"))).alias("new_id"),
        )
        .dropna()
        .select(
            "old_id", "new_id", F.explode(F.array("old_id", "new_id")).alias("file_id")
        )
    )


def resent_workbook_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the values that changed when a workbook was downloaded again."""
    return find_changed_figures(read_release_files(spark, folder))
