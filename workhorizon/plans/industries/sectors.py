"""Naive Bayes text classifier that predicts a sector from an industry name.

The model consists only of word and character n-gram counts per sector. Subtracting an example's
own counts yields the model trained without it, so leave-one-out evaluation needs no retraining.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import materialize, scratch_scope
from workhorizon.operators.joins import join_computed_lookup
from workhorizon.operators.reshape import union_all
from workhorizon.plans.forecast.facts import source_industry_names
from workhorizon.plans.forecast.inputs import Forecast
from workhorizon.plans.industries.spellings import read_industry_inputs
from workhorizon.sources.folder import TableFolder

# Smoothing pseudo-count per feature, distributed across sectors in proportion to their size.
PRIOR_STRENGTH = 10.0
NGRAM_LENGTH = 3
# A word's n-grams are highly correlated, so each is weighted lower than a whole word.
NGRAM_WEIGHT = 0.03
HEAD_NGRAM_WEIGHT = 0.3


def label_industry_names(forecast: Forecast) -> DataFrame:
    """Return each distinct ``name``, with a ``known_sector`` if it maps to exactly one sector."""
    mapping = forecast["industry_mapping"].toDF("name", "sector")
    unique_sector = F.when(F.min("sector") == F.max("sector"), F.min("sector"))
    return (
        union_all([mapping, source_industry_names(forecast).toDF("name").distinct()])
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(unique_sector.alias("known_sector"))
    )


def _extract_features(column_name: str) -> Column:
    """Extract a name's distinct words and n-grams as (``feature``, ``weight``) structs.

    The head word (the last word outside parentheses) identifies the activity, so it is also added
    as a separate feature. N-grams handle misspellings and scripts written without spaces.
    """

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)

    def extract_ngrams(tokens: Column) -> Column:
        padded = F.concat(F.lit(" "), F.array_join(tokens, "  "), F.lit(" "))
        return F.regexp_extract_all(
            padded, F.lit(f"(?=(.\\S{{{NGRAM_LENGTH - 2}}}.))"), 1
        )

    def build_features(values: Column, prefix: str, weight: float) -> Column:
        def to_feature(value: Column) -> Column:
            return F.struct(
                F.concat(F.lit(prefix), value).alias("feature"),
                F.lit(weight).alias("weight"),
            )

        return F.transform(F.array_distinct(values), to_feature)

    all_tokens = tokenize(F.col(column_name))
    head_candidates = tokenize(
        F.regexp_replace(column_name, r"\([^)]*\)?|\b\p{N}+\b", "")
    )
    head_word = F.slice(F.reverse(head_candidates), 1, 1)
    return F.concat(
        build_features(all_tokens, "word:", 1.0),
        build_features(extract_ngrams(all_tokens), "gram:", NGRAM_WEIGHT),
        build_features(head_word, "head:", 1.0),
        build_features(extract_ngrams(head_word), "head gram:", HEAD_NGRAM_WEIGHT),
    )


def predict_sectors(names: DataFrame) -> DataFrame:
    """Add ``predicted_sector`` to each name, training on all other names with a ``known_sector``."""
    names = materialize(names.withColumn("features", _extract_features("name")))
    examples = names.filter(F.col("known_sector").isNotNull()).selectExpr(
        "known_sector AS sector", "features"
    )
    sector_sizes = materialize(
        examples.groupBy("sector").agg(F.count("*").alias("sector_size"))
    )
    feature_counts = (
        examples.select("sector", F.explode("features.feature").alias("feature"))
        .groupBy("feature", "sector")
        .agg(F.count("*").alias("uses"))
    )
    # Every name gets the empty feature, so the two largest sectors are always candidates. One of
    # them is the best prediction for a name whose words are all out of vocabulary.
    largest_sectors = sector_sizes.orderBy(F.desc("sector_size"), "sector").limit(2)
    fallback = largest_sectors.selectExpr("'' AS feature", "sector", "0L AS uses")
    model = feature_counts.union(fallback).join(sector_sizes, "sector")
    model = model.withColumn(
        "all_size", sector_sizes.agg(F.sum("sector_size")).scalar()
    )

    held_out_count = F.col("sector").eqNullSafe(F.col("known_sector")).cast("int")
    training_size = F.col("all_size") - F.col("known_sector").isNotNull().cast("int")
    prior = F.try_divide(F.col("sector_size") - held_out_count, training_size)
    evidence = F.log1p(
        F.greatest(F.col("uses") - held_out_count, F.lit(0)) / (PRIOR_STRENGTH * prior)
    )
    evidence = evidence * F.col("weight")
    features = F.expr(
        "inline(array_append(features, struct('' AS feature, 0D AS weight)))"
    )
    matches = join_computed_lookup(
        names.select("name", "known_sector", features), model, ["feature"]
    )
    scores = matches.groupBy("name", "known_sector", "sector").agg(
        F.round(F.max(F.log(prior)) + F.sum(F.when(prior > 0, evidence)), 9).alias(
            "score"
        )
    )
    sort_key = F.when(F.col("score").isNotNull(), F.struct(-F.col("score"), "sector"))
    return scores.groupBy("name", "known_sector").agg(
        F.min(sort_key)["sector"].alias("predicted_sector")
    )


def compute_held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the leave-one-out accuracy and the majority-class baseline."""
    correct_count = F.count_if(F.col("predicted_sector") == F.col("known_sector"))
    sector_counts = (
        predictions.filter(F.col("known_sector").isNotNull())
        .groupBy("known_sector")
        .agg(F.count("*").alias("examples"), correct_count.alias("right"))
    )
    return sector_counts.selectExpr(
        "coalesce(sum(examples), 0) AS example_count",
        "sum(`right`) / sum(examples) AS accuracy",
        "max(examples) / sum(examples) AS commonest_share",
    )


def predict_industry_sector(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict a sector for every industry name and save ``predictions`` and ``accuracy``."""
    output_folder = TableFolder(spark, output)
    with scratch_scope(spark), output_folder.transaction():
        names = label_industry_names(read_industry_inputs(spark, folder))
        predictions = output_folder.replace("predictions", predict_sectors(names))
        output_folder.replace("accuracy", compute_held_out_accuracy(predictions))
    return predictions
