"""Read CSV lookup tables with headers from paths or a ``content`` column. Codes remain strings."""

import csv
from io import StringIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.functions.columns import ColumnOrName
from workhorizon.functions.text import MISSING_TEXT, trimmed


def clean_field(field: ColumnOrName) -> Column:
    """Trim a field, returning null if it is empty or ``NA``."""
    return F.nullif(trimmed(field), F.lit(MISSING_TEXT))


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, returning every column as a cleaned string."""
    df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=True
    )
    return df.select(*(clean_field(name).alias(name.strip()) for name in df.columns))


def read_code_lists(
    files_df: DataFrame, code_header: Column, label_header: Column
) -> DataFrame:
    """Extract the ``record_number``, ``code`` and ``label`` of every record in each file.

    The code and label columns are resolved by header name, which may vary by file. A file with no
    usable records still yields one row with a null record number: ``problem`` is set if the file
    is not UTF-8, and ``lacks`` lists any missing required headers.
    """
    passthrough_columns = [name for name in files_df.columns if name != "content"]
    parsed_df = files_df.withColumn(
        "records", F.arrow_udf(_parse_csv_batch, "array<array<string>>")("content")
    )
    headers = F.transform(
        F.coalesce(F.get("records", 0), F.array()), lambda name: trimmed(name)
    )
    required_headers = F.array(code_header, label_header)
    resolved_df = parsed_df.withColumns(
        {
            "problem": F.when(F.col("records").isNull(), "not UTF-8 text"),
            "lacks": F.array_except(required_headers, headers),
            "places": F.transform(
                required_headers, lambda name: F.array_position(headers, name) - 1
            ),
        }
    )
    data_records = F.when(
        F.size("lacks") == 0, F.slice("records", 2, F.size("records"))
    )
    return resolved_df.select(
        "*", F.posexplode_outer(data_records).alias("index", "fields")
    ).select(
        *passthrough_columns,
        "problem",
        "lacks",
        (F.col("index") + 1).alias("record_number"),
        clean_field(F.get("fields", F.col("places")[0].cast("int"))).alias("code"),
        clean_field(F.get("fields", F.col("places")[1].cast("int"))).alias("label"),
    )


def _parse_csv_batch(contents: pa.Array) -> pa.Array:
    csv.field_size_limit(2**31 - 1)
    return pa.array(
        map(_parse_csv, contents.to_pylist()), pa.list_(pa.list_(pa.string()))
    )


def _parse_csv(content: bytes) -> list[list[str]] | None:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    return list(
        filter(None, csv.reader(StringIO(text, newline=""), skipinitialspace=True))
    )
