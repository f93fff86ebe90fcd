"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py INPUT OUTPUT [--sequences]
"""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import scratch_scope, ensure_parallelism
from workhorizon.llm.columns import unwrap_rows, wrap_rows
from workhorizon.llm.decontamination import find_contamination
from workhorizon.llm.line_dedup import remove_boilerplate
from workhorizon.llm.quality_classifier import score_quality, train_quality_model
from workhorizon.llm.queries import (
    MIN_QUALITY,
    packing_plan,
    training_labels,
    training_sequences,
)
from workhorizon.llm.simhash import drop_near_duplicates
from workhorizon.session import build_session
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import (
    InputError,
    fingerprint_table_files,
    read_table,
    require_columns,
)

INPUT_COLUMNS = {
    "documents": ["doc_id", "text", "source"],
    "labels": ["doc_id", "quality"],
    "benchmark": ["item_id", "text"],
}


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the line classifier on ``labels`` and filter out low-quality documents.

    Nothing is dropped if there are no labels, and a score of exactly 0.5 passes. Null text is
    scored as empty, and long text is not truncated. Duplicate rows are kept or dropped together.
    Empty input produces empty output.
    """
    model = train_quality_model(docs, training_labels(spark, sf_dir))
    scored_df = score_quality(
        wrap_rows(ensure_parallelism(docs), text=F.col("text")), model
    )
    return unwrap_rows(scored_df.filter(F.col("score") >= MIN_QUALITY))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and recompute ``n_chars``. No rows are dropped.

    Identical texts within a source count as one page, so a heavily duplicated article reaches the
    next stage intact. A line on exactly 5% of pages is kept. Null sources form one group, null
    text stays null, and long text is not truncated. Empty input produces empty output.
    """
    pages_df = wrap_rows(docs, text=F.col("text"), source=F.col("source"))
    pruned_df = pages_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    cleaned_df = remove_boilerplate(pruned_df, "source", copies_count_once=True)
    updates = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return unwrap_rows(cleaned_df, text=F.col("text"), **updates)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates by full-text SimHash, keeping the smallest id in each cluster.

    Null and blank texts form one cluster. Exactly one row is kept even if rows are duplicated or
    tie on id. Null ids sort last. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the full text overlaps with ``benchmark``.

    Null and blank texts are kept. Duplicate rows are kept or dropped together. Empty input
    produces empty output.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(wrap_rows(docs, text=F.col("text")), benchmark_df)
    return unwrap_rows(flagged_df.filter(~F.col("contaminated")))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence.

    Null or empty text becomes a single EOS token, and long text is split into chunks. Duplicate
    rows, null ids and equal-length chunks all get distinct positions. Only ``doc_id`` and ``text``
    are read. Empty input produces empty output.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read.

    Each result is committed to ``output`` under the stage name as soon as it is complete. A rerun
    resumes after the last committed stage, or restarts if any input file has changed. All inputs
    are validated before the first stage starts.
    """
    inputs = {
        name: require_columns(read_table(spark, sf_dir, name), name, columns)
        for name, columns in INPUT_COLUMNS.items()
    }
    store = TableFolder(spark, output)
    fingerprint = fingerprint_table_files(spark, sf_dir, INPUT_COLUMNS)
    if store.progress.get("inputs") != fingerprint:
        with store.transaction(replace_all=True):
            store.progress["inputs"] = fingerprint
    docs = inputs["documents"]
    for name, stage in STAGES:
        if name not in store:
            with scratch_scope(spark), store.transaction():
                store.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


def save_sequences(store: TableFolder) -> None:
    """Add the ``sequences`` table of training token ids to a completed :func:`run`'s output."""
    if "sequences" not in store:
        docs, plan_df = (store.read(name) for name, _ in STAGES[-2:])
        with store.transaction():
            store.replace("sequences", training_sequences(docs, plan_df))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help=f"the folder of the tables {', '.join(INPUT_COLUMNS)}"
    )
    parser.add_argument("output", help="the folder to write, or to resume in")
    parser.add_argument(
        "--sequences", action="store_true", help="also write the token ids"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        run(spark, args.input, args.output)
    except InputError as error:
        sys.exit(f"corpus_pipeline: {error}")
    store = TableFolder(spark, args.output)
    if args.sequences:
        save_sequences(store)
    for name, _ in STAGES:
        print(f"{name}: {store.read(name).count():,} rows")


if __name__ == "__main__":
    main()
