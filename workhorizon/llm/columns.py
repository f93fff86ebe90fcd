"""Column expressions and row helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.functions.columns import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_WHITESPACE = " \t\n\v\f\r"


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression used inside an array function is re-evaluated for every element. Moving it to a
    separate column does not help, since the optimiser inlines columns into later filters.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def wrap_rows(df: DataFrame, **keys: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside ``keys``, to avoid column name collisions."""
    return df.select(
        F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def unwrap_rows(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`wrap_rows`. Each result replaces the column of the same name or is appended."""
    result_cols = {name: result.alias(name) for name, result in results.items()}
    row_cols = [
        result_cols.pop(name.lower(), F.col(f"row.{quoted(name)}"))
        for name in wrapped.schema["row"].dataType.names
    ]
    return wrapped.select(*row_cols, *result_cols.values())


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str] = ()
) -> DataFrame:
    """Add the named fields of a struct as columns, defaulting to all fields."""
    wrapped = wrap_rows(df, record=struct_col)
    field_names = field_names or wrapped.schema["record"].dataType.names
    return unwrap_rows(wrapped, **{name: F.col("record")[name] for name in field_names})
