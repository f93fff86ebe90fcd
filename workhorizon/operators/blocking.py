"""Blocking: generate candidate pairs for similarity joins without a cross join."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize, ensure_parallelism

# A bucket is oversized when both sides exceed roughly this many rows. Any other bucket produces
# at most this many pairs per row on average.
MAX_BUCKET_SIZE = 64
# Sample 1 in N texts to detect oversized buckets. This only affects how a bucket is paired.
SAMPLING_STEP = 16


def distinct_texts(
    left: DataFrame, right: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate both sides' non-null ``text``, adding ``id``, ``is_left`` and ``is_right``.

    The ID is a hash that replaces the text during shuffles. Collisions can add candidates but
    never drop any.
    """
    combined_df = left.select(*scope, "text", F.lit(True).alias("is_left")).union(
        right.select(*scope, "text", F.lit(False))
    )
    return materialize(
        combined_df.filter(F.col("text").isNotNull())
        .groupBy(*scope, "text")
        .agg(F.max("is_left").alias("is_left"), (~F.min("is_left")).alias("is_right"))
        .withColumn("id", F.xxhash64(*scope, "text"))
    )


def candidate_pairs(
    texts: DataFrame,
    assign_buckets: Callable[[DataFrame], DataFrame],
    tokenize: Callable[[DataFrame], DataFrame],
    payload_cols: Sequence[str] = ("text",),
    scope: Sequence[str] = (),
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return distinct pairs of texts that share a bucket, as ``left_`` and ``right_`` columns.

    ``assign_buckets`` expands the output of :func:`distinct_texts` to one row per text and
    ``bucket``. Buckets with more than about ``crowd`` rows on both sides are subdivided:
    ``tokenize`` expands their members to ``token`` rows, and only members that share a token are
    paired. It must guarantee that every true match shares a token.
    """
    sampling_step = SAMPLING_STEP if crowd >= SAMPLING_STEP else 1
    oversized_df = (
        assign_buckets(texts.filter(f"id % {sampling_step} = 0"))
        .groupBy("bucket")
        .agg(F.expr("least(count_if(is_left), count_if(is_right)) AS smaller_side"))
        .filter(f"smaller_side > {crowd // sampling_step}")
        .select("bucket")
    )
    bucketed_df = assign_buckets(ensure_parallelism(texts, "id"))
    if not oversized_df.isEmpty():
        oversized_df = materialize(oversized_df)
        columns = ["id", "is_left", "is_right"]
        tokens_df = tokenize(bucketed_df.join(oversized_df, "bucket", "left_semi"))
        bucketed_df = materialize(
            bucketed_df.join(oversized_df, "bucket", "left_anti")
            .select("bucket", *columns)
            .union(tokens_df.select(F.xxhash64("bucket", "token"), *columns))
        )

    def select_side(
        df: DataFrame, side: str, shared_cols: Sequence[str], side_cols: Sequence[str]
    ) -> DataFrame:
        return df.filter(f"is_{side}").selectExpr(
            *shared_cols, *(f"{c} AS {side}_{c}" for c in side_cols)
        )

    # Force a sort-merge join: Spark estimates size from the texts alone and might broadcast a side.
    left, right = (
        select_side(bucketed_df, side, ["bucket"], ["id"]) for side in ("left", "right")
    )
    return (
        left.join(right.hint("merge"), "bucket")
        .drop("bucket")
        .distinct()
        .join(select_side(texts, "left", scope, ["id", *payload_cols]), "left_id")
        .join(
            select_side(texts, "right", scope, ["id", *payload_cols]),
            [*scope, "right_id"],
        )
    )
