"""An output folder of named Parquet tables with atomic, multi-table commits.

Each transaction writes to a new subfolder and then commits a versioned manifest listing the
current files of each table. Readers use the latest manifest. A job that fails midway therefore
leaves the previous snapshot readable, and a rerun replaces earlier output without deleting anything.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from workhorizon.execution import (
    estimate_input_bytes,
    materialize_if_needed,
    scratch_path,
    shuffle_partitions,
    get_max_partition_bytes,
)
from workhorizon.operators.joins import null_safe_join
from workhorizon.sources.files import SharedPath
from workhorizon.sources.tables import InputError

# A table's change sets are merged when their count exceeds this limit. Once they reach
# COMPACTION_RATIO of the base size they are compacted into it, which bounds write amplification.
MAX_CHANGE_SETS = 16
COMPACTION_RATIO = 0.25
MIN_BUCKETS = 32
# Appended parts are checked in batches of this size and merged if they are small.
PARTS_PER_MERGE = 16

_MERGED = "merged"


class TableFolder:
    """A snapshot of the tables under ``path``, taken on open. Supports one writer at a time.

    The path defaults to a new folder under the cluster's checkpoint directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = SharedPath(spark, path or scratch_path(spark, "output")).qualified()
        self._draft: str | None = None
        self._load()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def properties(self, name: str) -> dict:
        """Return the properties stored with a table."""
        return self._entry(name)["properties"]

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered to the keys in ``only``."""
        entry = self._entry(name)
        schema = StructType.fromJson(entry["schema"])
        bucket_predicate = _bucket_filter(only, entry)

        def scan(parts: Sequence[str], read_schema: StructType) -> DataFrame:
            df = self._scan(parts, read_schema).filter(bucket_predicate)
            return (
                df
                if only is None
                else null_safe_join(df, only, only.columns, "left_semi")
            )

        if not entry["changes"]:
            return self._still_listed(scan(entry["parts"], schema), entry)
        changes = scan(entry["changes"], _add_version_field(schema))
        latest_df = (
            _get_latest_changes(changes, entry)
            if len(entry["changes"]) > 1
            else changes
        )
        if not entry["parts"]:
            return latest_df.select(*schema.names)
        key = entry["key"]
        base_df = scan(entry["parts"], schema)
        if entry["newest"] and entry.get("folded"):
            matched_df = null_safe_join(base_df, changes.select(*key), key, "left_semi")
            latest_df = _get_latest_changes(
                changes.unionByName(matched_df, allowMissingColumns=True), entry
            )
        unchanged_df = null_safe_join(base_df, changes.select(*key), key, "left_anti")
        return unchanged_df.unionByName(latest_df.select(*schema.names))

    def read_stacked(
        self, names: Iterable[str], version: int | None = None
    ) -> DataFrame:
        """Union several tables in one scan, adding ``table_name``. Missing columns are null.

        Pass the latest ``version`` to read only the rows added by that version.
        """
        entries = [self._entry(name) for name in names]
        if any(
            e["changes"] or e.get("listed_in") != entries[0].get("listed_in")
            for e in entries
        ):
            raise ValueError(
                "tables that change in different ways must be read on their own"
            )
        fields = {
            field["name"]: field
            for entry in entries
            for field in entry["schema"]["fields"]
        }
        schema = StructType.fromJson({"fields": list(fields.values())})
        parts = (part for entry in entries for part in entry["parts"])
        df = self._scan(
            [part for part in parts if version in (None, _get_part_version(part))],
            schema,
        )
        folder_name_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        df = df.selectExpr(f"{folder_name_expr} AS table_name", "*")
        return df if version else self._still_listed(df, entries[0])

    @contextmanager
    def transaction(self, replace_all: bool = False) -> Iterator["TableFolder"]:
        """Atomically commit the block's writes and ``progress`` updates if it succeeds."""
        self.version += 1
        self._draft = f"{self.version:08d}-{uuid4().hex[:8]}"
        if replace_all:
            self._tables, self.progress = {}, {}
        try:
            yield self
            manifest = json.dumps({"tables": self._tables, "progress": self.progress})
            self._manifest_file().create(manifest)
        except BaseException:
            self._load()
            raise
        finally:
            self._draft = None

    def replace(self, name: str, rows: DataFrame, **properties) -> DataFrame:
        """Overwrite a table. Like the other write methods, return the rows read back from storage."""
        parts = [self._write(name, rows)]
        self._tables[name] = {
            **_new_table_entry(rows),
            "parts": parts,
            "properties": properties,
        }
        return self._scan(parts, rows.schema)

    def append(
        self,
        name: str,
        rows: DataFrame,
        while_listed_in: tuple[str, Sequence[str]] | None = None,
        lists_files: bool = False,
        **properties,
    ) -> DataFrame:
        """Append rows to a table.

        ``while_listed_in`` names a reference table and join keys. Rows are visible only while their
        key exists in that table, so a single upsert there can invalidate any number of rows here.

        Small existing parts are compacted, so the part count scales with data volume rather than
        the number of appends. Set ``lists_files`` to skip compaction for a table that tracks files
        under :meth:`new_part`, since its parts keep those files out of :meth:`superseded`.
        """
        previous_entry = self._tables.get(name) or _new_table_entry(rows)
        if not lists_files:
            self._merge_small_parts(name, previous_entry)
        written_df = self.replace(name, rows, **properties)
        self._tables[name]["parts"][:0] = previous_entry["parts"]
        self._tables[name]["settled"] = previous_entry.get("settled", 0)
        if while_listed_in:
            reference_table, join_keys = while_listed_in
            self._tables[name]["listed_in"] = [reference_table, list(join_keys)]
        return written_df

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        newest: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert by ``key``, writing only the given rows, which must be unique per key.

        When a key is upserted more than once, the row with the highest ``newest`` values is kept,
        with ties going to the latest upsert. A new table is hash-bucketed on ``bucket_by``, so
        reads that filter on those columns with ``only`` can prune the other buckets.
        """
        entry = self._tables.setdefault(name, _new_table_entry(rows))
        if bucket_by and not entry["parts"] + entry["changes"]:
            entry["buckets"] = [
                max(MIN_BUCKETS, shuffle_partitions(self.spark)),
                *bucket_by,
            ]
        entry.update(key=list(key), newest=list(newest))
        part = self._write(
            name, rows.withColumn("_version", F.lit(self.version)), entry
        )
        entry["changes"].append(part)
        if len(entry["changes"]) > MAX_CHANGE_SETS:
            self._compact(name)
        return self._scan([part], rows.schema)

    def new_part(self, name: str) -> str:
        """Return a location, relative to ``path``, for files written by the open transaction."""
        if self._draft is None:
            raise RuntimeError("a table folder is only written inside transaction()")
        return f"{self._draft}/{name}"

    def superseded(self) -> list[str]:
        """List subfolders that no current table references, for a retention policy to expire."""
        referenced = {
            part.partition("/")[0]
            for entry in self._tables.values()
            for part in entry["parts"] + entry["changes"]
        }
        names = SharedPath(self.spark, self.path).names()
        version_dirs = (
            name for name in names if re.fullmatch(r"\d{8}-[0-9a-f]{8}", name)
        )
        return [
            name
            for name in version_dirs
            if name not in referenced and int(name[:8]) <= self.version
        ]

    def _load(self) -> None:
        names = SharedPath(self.spark, f"{self.path}/_versions").names()
        versions = [
            int(name[:8]) for name in names if re.fullmatch(r"\d{8}\.json", name)
        ]
        self.version = max(versions, default=0)
        manifest = json.loads(self._manifest_file().read_text()) if versions else {}
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.progress: dict = manifest.get("progress", {})

    def _manifest_file(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_versions/{self.version:08d}.json")

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise InputError(f"there is no saved table {name} in {self.path}")
        return self._tables[name]

    def _compact(self, name: str) -> None:
        entry = self._entry(name)
        schema = StructType.fromJson(entry["schema"])
        changes = self._scan(entry["changes"], _add_version_field(schema))
        base_bytes = (
            estimate_input_bytes(self._scan(entry["parts"], schema))
            if entry["parts"]
            else 0
        )
        if estimate_input_bytes(changes) < COMPACTION_RATIO * base_bytes:
            entry["changes"] = [
                self._write(
                    f"{name}-merged", _get_latest_changes(changes, entry), entry
                )
            ]
        else:
            compacted_part = self._write(f"{name}-folded", self.read(name), entry)
            entry.update(parts=[compacted_part], changes=[], folded=True)

    def _merge_small_parts(self, name: str, entry: dict) -> None:
        """Compact small appended parts.

        The first ``settled`` parts average at least one input split and are never rewritten.
        """
        parts = entry["parts"]
        num_settled = entry.get("settled", 0)
        if len(parts) - num_settled < PARTS_PER_MERGE:
            return
        recent_df = self._scan(
            parts[num_settled:], StructType.fromJson(entry["schema"])
        )
        num_splits = estimate_input_bytes(recent_df) // get_max_partition_bytes(
            self.spark
        )
        if num_splits < len(parts) - num_settled:
            parts[num_settled:] = [
                self._write(f"{_MERGED}/{name}", recent_df.coalesce(num_splits + 1))
            ]
        if num_splits:
            entry["settled"] = len(parts)

    def _still_listed(self, rows: DataFrame, entry: dict) -> DataFrame:
        if not entry.get("listed_in"):
            return rows
        reference_table, join_keys = entry["listed_in"]
        return rows.join(self.read(reference_table), join_keys, "left_semi").select(
            *rows.columns
        )

    def _write(self, name: str, rows: DataFrame, entry: dict | None = None) -> str:
        part, writer = self.new_part(name), rows.write
        if entry and "buckets" in entry:
            # Range partitioning writes a small bucket as one file and splits a skewed one across tasks.
            bucketed_df = materialize_if_needed(rows).withColumn(
                "_bucket", _bucket(entry)
            )
            partitioned_df = bucketed_df.repartitionByRange("_bucket", *entry["key"])
            writer = partitioned_df.write.partitionBy("_bucket")
        writer.parquet(f"{self.path}/{part}", compression="zstd")
        return part

    def _scan(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        paths = (f"{self.path}/{part}" for part in parts)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _get_part_version(part: str) -> int:
    """Return the version that added a part's rows, or 0 for a merge of earlier parts."""
    return 0 if f"/{_MERGED}/" in part else int(part[:8])


def _bucket(entry: dict) -> Column:
    num_buckets, *columns = entry["buckets"]
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def _bucket_filter(keys_df: DataFrame | None, entry: dict) -> Column:
    """Build a bucket-pruning predicate on file paths, which Spark applies before opening files."""
    if (
        keys_df is None
        or "buckets" not in entry
        or not set(entry["buckets"][1:]) <= set(keys_df.columns)
    ):
        return F.lit(True)
    buckets = [
        str(row[0]) for row in keys_df.select(_bucket(entry)).distinct().collect()
    ]
    return F.regexp_extract("_metadata.file_path", "([0-9]+)/[^/]*$", 1).isin(buckets)


def _new_table_entry(rows: DataFrame) -> dict:
    return {
        "schema": rows.schema.jsonValue(),
        "parts": [],
        "changes": [],
        "properties": {},
    }


def _add_version_field(schema: StructType) -> StructType:
    return StructType(list(schema.fields)).add("_version", "integer")


def _get_latest_changes(changes: DataFrame, entry: dict) -> DataFrame:
    value_columns = [name for name in changes.columns if name not in entry["key"]]
    latest_row = F.max_by(
        F.struct(*value_columns), F.struct(*entry["newest"], "_version")
    )
    return (
        changes.groupBy(*entry["key"])
        .agg(latest_row.alias("_row"))
        .select(*entry["key"], "_row.*")
    )
