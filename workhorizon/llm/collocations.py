"""Collocations: frequent phrases whose parts seldom occur without each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize, releasing_shuffles
from workhorizon.llm.frequent_phrases import find_frequent_phrases
from workhorizon.operators.joins import join_lookup
from workhorizon.operators.ranking import number_rows
from workhorizon.operators.reshape import union_all

MIN_COUNT = 30
MAX_WORDS = 4
# A phrase is a fragment if a longer one accounts for at least this percentage of its occurrences.
FRAGMENT_PERCENT = 80
MAX_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    group: Column | str,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    fragment_percent: int = FRAGMENT_PERCENT,
) -> DataFrame:
    """Run :func:`find_frequent_phrases` and :func:`score_collocations` on each document group.

    Null and empty texts yield no phrases, long texts are not truncated, and duplicate rows are
    each counted. Null is a valid group. Empty input and groups without collocations yield no rows.
    Only ``text`` and the group are read, so other column names cannot conflict.
    """
    with releasing_shuffles(docs.sparkSession):
        counts = materialize(find_frequent_phrases(docs, group, min_count, max_words))
        return materialize(score_collocations(counts, fragment_percent))


def score_collocations(
    counts: DataFrame, fragment_percent: int = FRAGMENT_PERCENT
) -> DataFrame:
    """Score phrases of two or more words and filter out fragments.

    ``counts`` is the materialized output of :func:`find_frequent_phrases`. Each two-way split of
    a phrase has a Dice score: twice its ``count`` divided by the sum of ``left_count`` and
    ``right_count``, in millionths, rounded down with exact arithmetic. ``score`` is the minimum
    over all splits, with ties going to the first. ``group_words`` is the ``group``'s word count.
    """
    words = F.split("whole", " ")
    split_pos = F.col("cut")
    splits = (
        counts.filter(F.col("phrase").contains(" "))
        .withColumnsRenamed({"phrase": "whole", "count": "own"})
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
    )
    halves = F.array(
        F.slice(words, 1, split_pos), F.slice(words, split_pos + 1, F.size(words))
    )
    subphrases = splits.select("*", F.posexplode(halves).alias("side", "half")).select(
        *splits.columns, "side", F.array_join("half", " ").alias("phrase")
    )
    scored = (
        join_lookup(subphrases, counts, ["group", "phrase"], "inner")
        .groupBy("group", F.col("whole").alias("phrase"), "own", "cut")
        .agg(*(F.max(F.when(F.col("side") == side, F.col("count"))) for side in (0, 1)))
        .toDF("group", "phrase", "count", "cut", "left_count", "right_count")
        .withColumn(
            "score", F.expr(f"{2 * MAX_SCORE}BD * count DIV (left_count + right_count)")
        )
    )
    # Checking prefixes and suffixes is enough: for any superphrase, there is one at least as
    # frequent that starts or ends with the phrase.
    superphrase_counts = subphrases.select(
        "group", "phrase", F.col("own").alias("longer")
    )
    split_stats = F.struct("score", "cut", "count", "left_count", "right_count")
    collocations = (
        union_all([scored, superphrase_counts.filter(F.col("phrase").contains(" "))])
        .groupBy("group", "phrase")
        .agg(
            F.min(F.when(split_pos.isNotNull(), split_stats)).alias("at"),
            F.max("longer").alias("longer"),
        )
        .filter(f"longer IS NULL OR 100BD * longer < {fragment_percent}BD * at.count")
        .select(
            "group", "phrase", "at.count", "at.left_count", "at.right_count", "at.score"
        )
    )
    group_sizes = counts.filter(F.col("phrase") == "").selectExpr(
        "group", "count AS group_words"
    )
    return join_lookup(collocations, materialize(group_sizes), ["group"], "inner")


def get_top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return each group's ``top_n`` rows, with a ``rank`` by score, count, then byte order."""
    ranked = number_rows(
        collocations, ["group"], ["-score", "-count", "phrase"], "rank"
    )
    return ranked.filter(F.col("rank") <= top_n)
