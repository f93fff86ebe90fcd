"""A folder of user-facing workbooks, in which ``index.csv`` lists the current ones.

Each export writes a new subfolder and is published by moving its index to the root folder. The
index is the single source of truth for the current set, so there is no other state to keep in sync.
"""

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import scratch_path, scratch_scope
from workhorizon.sources.files import SharedPath, arrow_location
from workhorizon.sources.tables import InputError

INDEX_FILE = "index.csv"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class WorkbookSet:
    """The workbooks under ``path``, or under a new folder in the cluster's checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = SharedPath(spark, path or scratch_path(spark, "output")).qualified()

    def replace(self, write_workbooks: Callable[[str], DataFrame]) -> None:
        """Write a new export and publish it as the current set.

        ``write_workbooks`` writes to the given folder and returns a DataFrame listing each
        workbook's key, ``part`` and ``file_name``.
        """
        export_folder = f"export-{uuid4().hex[:12]}"
        export_path = f"{self.path}/{export_folder}"
        with scratch_scope(self.spark):
            files_df = write_workbooks(f"{export_path}/xlsx")
            sort_columns = files_df.columns[:2]
            listing_df = files_df.select(
                *sort_columns, F.concat(F.lit(f"{export_folder}/xlsx/"), "file_name")
            )
            listing_df = listing_df.toDF(*sort_columns, "path")
            listing_df.write.parquet(f"{export_path}/listing")
            listing_df.coalesce(1).sortWithinPartitions(sort_columns).write.csv(
                f"{export_path}/index", **_CSV_OPTIONS
            )
        file_names = SharedPath(self.spark, f"{export_path}/index").names()
        (index_part_file,) = (name for name in file_names if name.startswith("part-"))
        filesystem, root_path = arrow_location(self.path)
        filesystem.move(
            f"{root_path}/{export_folder}/index/{index_part_file}",
            f"{root_path}/{INDEX_FILE}",
        )

    def files(self) -> DataFrame:
        """Return the key, ``part`` and full ``path`` of each current workbook."""
        index_df = self._index()
        export_folder = _get_export_folder(index_df)
        listing_df = (
            self.spark.read.parquet(f"{self.path}/{export_folder}/listing")
            if export_folder
            else index_df
        )
        return listing_df.withColumn("path", F.concat(F.lit(f"{self.path}/"), "path"))

    def superseded(self) -> list[str]:
        """Return the subfolder names of previous and incomplete exports.

        Delete these only while no export is running.
        """
        current_folder = _get_export_folder(self._index())
        names = SharedPath(self.spark, self.path).names()
        return [
            name
            for name in names
            if re.fullmatch("export-[0-9a-f]{12}", name) and name != current_folder
        ]

    def _index(self) -> DataFrame:
        if not SharedPath(self.spark, f"{self.path}/{INDEX_FILE}").exists():
            raise InputError(f"no workbooks have been exported to {self.path}")
        return self.spark.read.csv(
            f"{self.path}/{INDEX_FILE}", multiLine=True, **_CSV_OPTIONS
        )


def _get_export_folder(index: DataFrame) -> str | None:
    first_row = index.first()
    return first_row.path.partition("/")[0] if first_row else None
