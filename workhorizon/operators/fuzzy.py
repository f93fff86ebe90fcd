"""Fuzzy join of two large DataFrames that finds every pair of names within edit distance 2.

Each name is covered by slightly overlapping windows, so that any single edit falls inside one
window and two edits affect at most two. Masking each pair of windows in turn gives the name's
blocking keys, and only names that share a bucket are compared. Names with long common boilerplate
produce oversized buckets, which are subdivided by deletion variants (up to two characters) of the
masked text. Neither step introduces false negatives.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.functions.distance import alignment_distance
from workhorizon.operators.blocking import (
    MAX_BUCKET_SIZE,
    candidate_pairs,
    distinct_texts,
)
from workhorizon.operators.joins import (
    join_computed_lookup,
    join_lookup,
    unmatched_lookup_entries,
)
from workhorizon.operators.reshape import union_all

MIN_WINDOWS = 4
MAX_WINDOWS = 32


def fuzzy_match_keys(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    scope: Sequence[str] = (),
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return every distinct pair of keys within edit distance 2, with its ``distance``.

    Null keys never match, and keys match only when their ``scope`` columns are equal.
    """
    texts = distinct_texts(
        left.select(*scope, F.col(left_key).alias("text")),
        right.select(*scope, F.col(right_key).alias("text")),
        scope,
    )
    return fuzzy_match_texts(texts, scope, crowd).toDF(
        *scope, left_key, right_key, "distance"
    )


def fuzzy_match_texts(
    texts: DataFrame, scope: Sequence[str] = (), crowd: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Fuzzy-match :func:`distinct_texts` output into ``left_text`` and ``right_text`` pairs."""
    distance = alignment_distance("left_text", "right_text").alias("distance")
    return (
        candidate_pairs(
            texts,
            partial(_build_masked_buckets, scope),
            _with_deletion_variants,
            scope=scope,
            crowd=crowd,
        )
        .select(*scope, "left_text", "right_text", distance)
        .filter("distance IS NOT NULL")
    )


def fuzzy_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Full outer join on keys within edit distance 2, keeping all matches and unmatched rows."""
    pairs_df = materialize(fuzzy_match_keys(left, right, left_key, right_key))
    left_joined_df = join_computed_lookup(
        left, join_lookup(right, pairs_df, [right_key], "inner"), [left_key]
    )
    joined_df = union_all(
        [left_joined_df, unmatched_lookup_entries(right, pairs_df, [right_key])]
    )
    return joined_df.select(*left.columns, *right.columns, "distance")


def _build_masked_buckets(scope: Sequence[str], texts: DataFrame) -> DataFrame:
    """Return the ``masked`` text and a ``bucket`` hash of the rest, per name and window pair.

    Window boundaries are based on the length two names have in common. Either window may contain
    one ``extra`` character that the other name lacks, which shifts all later offsets.
    """
    passthrough_cols = [*scope, "id", "is_left", "is_right"]
    window_count = f"least(greatest(int(sqrt(common)), {MIN_WINDOWS}), {MAX_WINDOWS})"
    unmasked_parts = [
        "left(text, head)",
        "substr(text, head + width + 1, middle)",
        "right(text, tail)",
    ]
    return (
        texts.selectExpr("*", "length(text) AS size", "explode(array(0, 1)) AS extra")
        .selectExpr("*", "explode(array(size - extra, size - extra - 1)) AS common")
        .filter("common >= 0")
        .selectExpr("*", f"{window_count} AS windows")
        .selectExpr("*", "explode(sequence(1, windows - 1)) AS j")
        .selectExpr("*", "explode(sequence(0, j - 1)) AS i")
        .selectExpr(
            "*",
            "int(i * common div windows) AS head",
            "int((i + 1) * common div windows) + 1 AS first_end",
            "int(j * common div windows) AS second_start",
            "greatest(common - int((j + 1) * common div windows) - 1, 0) AS tail",
        )
        .selectExpr(
            "*",
            "first_end + extra - head AS width",
            "greatest(second_start - first_end, 0) AS middle",
        )
        .selectExpr(
            *passthrough_cols,
            f"xxhash64({', '.join([*scope, 'common', 'i', 'j', *unmasked_parts])}) AS bucket",
            "overlay(substr(text, head + 1, size - head - tail), '', width + 1, middle) AS masked",
        )
    )


def _with_deletion_variants(members: DataFrame) -> DataFrame:
    """Emit a ``token`` per deletion of up to two characters; positions past the end are no-ops."""
    return (
        members.selectExpr("*", "explode(sequence(2, length(masked) + 2)) AS late_cut")
        .selectExpr("*", "explode(sequence(1, late_cut - 1)) AS early_cut")
        .filter("late_cut <= length(masked) + 1 OR early_cut > length(masked)")
        .selectExpr(
            "*", "overlay(overlay(masked, '', late_cut, 1), '', early_cut, 1) AS token"
        )
    )
