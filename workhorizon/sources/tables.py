"""Read and validate Parquet input tables stored by name in a folder."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class InputError(ValueError):
    """Raised when an input is missing or does not meet a job's requirements."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    try:
        return spark.read.parquet(f"{folder}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise InputError(f"there is no table {name} in {folder}") from error


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added."""
    # The braces make the path a glob, the only way a streaming source accepts a single file.
    return (
        spark.readStream.schema(read_table(spark, folder, name).schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def fingerprint_table_files(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> int:
    """Hash the path, size and modification time of every file in the given tables."""
    paths = [f"{folder}/{name}.parquet" for name in names]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def require_columns(
    df: DataFrame, name: str, required_columns: Iterable[str]
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InputError`` listing all missing required columns."""
    missing = [column for column in required_columns if column not in df.columns]
    if missing:
        raise InputError(f"{name} lacks the column(s) {', '.join(missing)}")
    return df
