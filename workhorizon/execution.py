"""Spark execution utilities: scratch tables, size estimates and concurrent actions."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from workhorizon.sources.files import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 10
ROW_WISE_OPERATORS = (
    "Project",
    "Filter",
    "Generate",
    "Union",
    "SubqueryAlias",
    "Repartition",
)
ORDER_PRESERVING_OPERATORS = ("Project", "Filter", "Generate", "Expand", "Union")

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return (
        f"{_scratch_scope.get() or _get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="workhorizon-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this context to a new directory and delete it on exit."""
    scratch_dir = scratch_path(spark, "job")
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        SharedPath(spark, scratch_dir).remove()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates lineage in a way that survives executor loss. It also provides accurate size
    statistics, so Spark can decide whether to broadcast the table in a later join. The files are
    deleted when the enclosing :func:`scratch_scope` ends, or at application exit if there is none.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path, partitionBy=partition_by)
    if _scratch_scope.get() is None:
        SharedPath(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its plan has only scans and row-wise operators."""
    nodes = _iter_non_scan_nodes(rows._jdf.queryExecution().analyzed())
    return (
        rows
        if all(node.nodeName() in ROW_WISE_OPERATORS for node in nodes)
        else materialize(rows)
    )


@contextmanager
def shuffled_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame for repeated reads, cached until exit if computing it needs a shuffle."""
    if reads_alike(rows):
        yield rows
        return
    spark = rows.sparkSession
    # AQE does not coalesce the small partitions of a cached DataFrame.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(rows) // get_max_partition_bytes(spark),
    )
    cached_df = rows.coalesce(min(num_partitions, shuffle_partitions(spark))).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def reads_alike(rows: DataFrame) -> bool:
    """Return whether the plan is shuffle-free, so partitioning and row order are deterministic."""
    # Caching hides any shuffles that would be rerun to recompute a lost partition.
    return not rows.is_cached and all(
        node.nodeName() in ORDER_PRESERVING_OPERATORS
        or (node.nodeName() == "Join" and "broadcast" in node.hint().toString())
        for node in _iter_non_scan_nodes(rows._jdf.queryExecution().optimizedPlan())
    )


def _iter_non_scan_nodes(plan) -> Iterator:
    children = plan.children()
    if children.nonEmpty():
        yield plan
    for index in range(children.size()):
        yield from _iter_non_scan_nodes(children.apply(index))


def collect_as_array_literal(spark: SparkSession, table: pa.Table) -> Column:
    """Convert a small table to a constant array of structs that is sent to tasks with the plan."""
    structs = table.to_struct_array().combine_chunks()
    list_array = pa.ListArray.from_arrays([0, len(structs)], structs)
    return spark.createDataFrame(pa.table({"rows": list_array})).scalar()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action run in this context.

    Spark otherwise keeps them until garbage collection, so they build up across materialized steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources. Unknown sizes are treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within the session's auto-broadcast threshold."""
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jconf.filesMaxPartitionBytes()


def ensure_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input that has fewer splits than cores. Use before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = estimate_input_bytes(rows) / get_max_partition_bytes(rows.sparkSession)
    return rows.repartition(num_cores, *keys) if num_splits < num_cores else rows


def run_concurrently(
    action: Callable[[Item], Outcome], items: Iterable[Item]
) -> dict[Item, Outcome]:
    """Run one Spark action per item concurrently, so that small jobs can use idle executors."""
    items = list(items)
    if len(items) < 2:
        return {item: action(item) for item in items}
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
