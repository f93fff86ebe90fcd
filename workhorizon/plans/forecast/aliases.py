"""Map caller-specific table and column names to the expected input names."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from workhorizon.sources.files import SharedPath
from workhorizon.sources.tables import InputError


@dataclass(frozen=True)
class Aliases:
    """Mappings from source table and column names to their expected names.

    Aliases match exactly and apply simultaneously, so two names can be swapped. Unmapped names
    are unchanged. ``columns`` applies to every table. ``columns_of`` holds per-table mappings,
    keyed by expected table name, which take precedence over ``columns``.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    columns_of: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Aliases":
        """Load a JSON file with optional ``tables``, ``columns`` and ``columns_of`` objects."""
        return cls(**json.loads(SharedPath(spark, path).read_text()))

    def source_table(self, spark: SparkSession, folder: str, name: str) -> str:
        """Resolve an expected table name to its source table name in ``folder``."""
        candidates = [
            source
            for source in {name, *self.tables}
            if self.tables.get(source, source) == name
        ]
        if len(candidates) > 1:
            files = set(SharedPath(spark, folder).names())
            candidates = [
                source
                for source in candidates
                if files & {f"{source}.parquet", f"{source}.csv"}
            ]
        if not candidates:
            raise InputError(f"no table in {folder} is read as {name}")
        if len(candidates) > 1:
            raise InputError(
                f"{' and '.join(sorted(candidates))} would both be read as {name}"
            )
        return candidates[0]

    def rename(self, df: DataFrame, name: str) -> DataFrame:
        """Rename the columns of input ``name`` to their expected names."""
        sources = {}
        column_map = {**self.columns, **self.columns_of.get(name, {})}
        for source in df.columns:
            expected = column_map.get(source, source)
            if sources.setdefault(expected, source) != source:
                raise InputError(
                    f"in {name}, {sources[expected]} and {source} would both be read as {expected}"
                )
        return df.toDF(*(column_map.get(source, source) for source in df.columns))


NO_ALIASES = Aliases()
