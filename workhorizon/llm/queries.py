"""Queries that run each corpus operator with its production settings on a folder of tables.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``pages``
(``page_id``, ``url``, ``html``), ``benchmark`` (``item_id``, ``text``) and ``labels`` (``doc_id``,
``quality``, ``toxic``). Most queries return one row per document. Long outputs are reported as
digests so that runs can be compared.
"""

import os
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import ensure_parallelism
from workhorizon.llm.collocations import get_top_collocations, mine_collocations
from workhorizon.llm.columns import text_or_empty, extract_words
from workhorizon.llm.decontamination import find_contamination
from workhorizon.llm.filter_audit import (
    DuplicateFilter,
    audit_filter_orders,
    find_failures,
)
from workhorizon.llm.html_extraction import (
    ContentModel,
    extract_main_text,
    train_content_model,
)
from workhorizon.llm.html_layouts import generate_synthetic_pages
from workhorizon.llm.license_scan import scan_licenses
from workhorizon.llm.line_dedup import remove_boilerplate
from workhorizon.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_chunks
from workhorizon.llm.quality_classifier import score_quality, train_quality_model
from workhorizon.llm.quality_rules import apply_quality_rules, learn_quality_rules
from workhorizon.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, scan_secrets
from workhorizon.llm.simhash import near_duplicate_groups
from workhorizon.llm.substring_dedup import remove_repeated_passages
from workhorizon.llm.tokenization import tokenize_into_pieces
from workhorizon.llm.toxicity import score_toxicity, train_toxicity_model
from workhorizon.sources.tables import InputError, read_table

MIN_QUALITY = 0.5
MIN_TOXICITY = 0.3
COLLOCATIONS_PER_LANGUAGE = 2000
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Flag the one-third holdout split, whose quality labels are excluded from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    contamination = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using a content model trained on the synthetic starter set."""
    extracted = extract_main_text(
        ensure_parallelism(read_table(spark, folder, "pages")),
        _train_starter_model(spark),
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. Use the ``held_out`` rows to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, training_labels(spark, folder))
    return score_quality(ensure_parallelism(docs), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return near_duplicate_groups(_read_documents(spark, folder)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics and the rule that rejects it, if any."""
    docs = read_table(spark, folder, "documents")
    rules = learn_quality_rules(docs, training_labels(spark, folder))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(ensure_parallelism(docs), rules)
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def text_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines, detected per ``source``, from each document."""
    cleaned = remove_boilerplate(read_table(spark, folder, "documents"), "source")
    return cleaned.select("doc_id", "source", "n_lines", "n_removed_lines", "text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's license notices and their positions. ``notices`` is JSON."""
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        F.size("notices").cast("bigint").alias("n_notices"),
        F.array_join("licenses", ",").alias("licenses"),
        F.to_json("notices").alias("notices"),
    )


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_plan(_read_documents(spark, folder), tokenizer_folder)


def packing_plan(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize and pack documents. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    return pack_chunks(_tokenize_documents(docs, tokenizer_folder).drop("ids"))


def training_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Assemble each sequence's token ``ids`` from a :func:`packing_plan` of the same documents."""
    join_key = F.struct("doc_id", "piece", "ids_crc32").alias("key")
    chunks = (
        _tokenize_documents(docs, tokenizer_folder)
        .select(join_key, "ids")
        .dropDuplicates(["key"])
    )
    return assemble_sequences(
        plan.select(join_key, "sequence_id", "offset").join(chunks, "key")
    )


def _tokenize_documents(docs: DataFrame, tokenizer_folder: str | None) -> DataFrame:
    tokenizer_folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_folder:
        raise InputError(
            f"name the folder of {TOKENIZER_FILE}, or set TOKENIZER_DIR to it"
        )
    tokenizer_file = os.path.join(tokenizer_folder, TOKENIZER_FILE)
    chunks = tokenize_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in passages duplicated from an earlier document."""
    deduplicated = remove_repeated_passages(_read_documents(spark, folder))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credential spans. The counts and digest cover only the generic rules.

    Generic rules report the whole match, so an assignment's span starts at the secret's name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [
        *(rule._replace(whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]
    return scan_secrets(_read_documents(spark, folder), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top collocations per language. A null language is treated as ``und``.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts at its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    language = F.coalesce("lang", F.lit("und"))
    collocations = mine_collocations(read_table(spark, folder, "documents"), language)
    return get_top_collocations(collocations, COLLOCATIONS_PER_LANGUAGE).selectExpr(
        "group AS lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "group_words AS n",
        "score",
    )


def heuristic_filters() -> dict[str, Column | DuplicateFilter]:
    """Return filters for short, repetitive, uppercase-heavy, markup and duplicate text."""
    text = text_or_empty("text")
    words = extract_words("text")
    n_words = F.size(words).cast("bigint")
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
    return {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct(words)).cast("bigint") < 80 * n_words,
        "C": 10 * n_uppercase > F.length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter("text"),
    }


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what the :func:`heuristic_filters` remove per language, for every filter order."""
    labels = read_table(spark, folder, "labels")
    failures = find_failures(
        _read_documents(spark, folder), heuristic_filters(), text_or_empty("lang")
    )
    good_ids, toxic_ids = (
        labels.filter(F.col(name) == 1).select("doc_id")
        for name in ("quality", "toxic")
    )
    audit = audit_filter_orders(failures, good=good_ids, toxic=toxic_ids)
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the labels are held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(ensure_parallelism(docs), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_TOXICITY).cast("int").alias("predicted"),
    )


@lru_cache(maxsize=1)
def _train_starter_model(spark: SparkSession) -> ContentModel:
    return train_content_model(generate_synthetic_pages(spark))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, "documents"))
