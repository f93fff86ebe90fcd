"""Helpers for quoting arbitrary column names and hashing rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    return F.col(quoted(column)) if isinstance(column, str) else column


def row_hash(*column_names: str) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, it encodes which are null."""
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, column_names)
    )
    return F.expr(f"xxhash64({hash_args})")
