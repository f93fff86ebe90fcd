"""Test the audit against a reference that applies the filters in every order. The texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import assert_rows_equal
from workhorizon.llm.filter_audit import (
    DuplicateFilter,
    audit_filter_orders,
    find_failures,
    get_passing_rows,
)
from workhorizon.llm.queries import filter_interactions, heuristic_filters


def test_sample_corpus_matches_brute_force(spark, folder, table_rows):
    labels = table_rows("labels", "doc_id", "quality", "toxic")
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[col_index] == 1} for col_index in (1, 2)
    )
    docs = table_rows("documents", "doc_id", "lang", "text")
    assert_rows_equal(
        filter_interactions(spark, folder),
        brute_force.audit_filters(docs, good_ids, toxic_ids),
    )


def test_handles_edge_case_rows_and_threshold_boundaries(
    spark, odd_docs, with_clashing_columns, either_join
):
    def make_text(word_count, distinct_count):
        return " ".join(f"w{i % distinct_count}" for i in range(word_count))

    boundary_texts = [
        make_text(99, 99),
        make_text(100, 80),
        make_text(100, 79),
        "A😀" + "é" * 8,
        "AÉ|" * 3,
    ]
    docs = [(doc_id, None, text) for doc_id, text in odd_docs]
    docs += [(200 + i, "edge", text) for i, text in enumerate(boundary_texts)]
    docs += [
        (300, "copy in another part", boundary_texts[1]),
        (301, "clean", make_text(120, 120)),
    ]
    docs_df = with_clashing_columns(docs, "doc_id bigint, lang string, text string")
    good_df, toxic_df = (
        spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id bigint")
        for ids in ([105, 105, None, 300, 999], [])
    )
    audit_df = audit_filter_orders(
        find_failures(docs_df, heuristic_filters(), "lang"),
        good=good_df,
        toxic=toxic_df,
    )
    assert_rows_equal(
        audit_df.withColumn("filter_order", F.array_join("filter_order", "")).drop(
            "filter"
        ),
        brute_force.audit_filters(docs, {105, 300}, set()),
    )


def test_two_filters_match_hand_computed_results(spark):
    rows = [(1, "a"), (2, "a"), (3, "long"), (4, "long"), (5, "long"), (6, None)]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string")
    filters = {"short": F.length("text") < 2, "copy": DuplicateFilter("text")}
    failures = find_failures(docs_df, filters, F.lit("all"))
    assert_rows_equal(failures.failing["copy"].select("doc_id"), [(2,), (4,), (5,)])
    assert_rows_equal(
        get_passing_rows(failures, filters).select("doc_id"), [(3,), (6,)]
    )
    assert_rows_equal(
        audit_filter_orders(failures, wanted=docs_df.filter("doc_id = 2")).drop(
            "part", "filter_order"
        ),
        [
            (1, "short", 4, 2, 0, 1, 1, 3),
            (2, "copy", 2, 2, 1, 2, 0, 5),
            (1, "copy", 3, 3, 0, 2, 1, 5),
            (2, "short", 2, 1, 1, 1, 0, 3),
        ],
    )


def test_handles_empty_input_and_rejects_too_many_filters(spark):
    docs_df = spark.createDataFrame([], "doc_id bigint, lang string, text string")
    assert (
        audit_filter_orders(
            find_failures(docs_df, heuristic_filters(), "lang")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 7 filters"):
        find_failures(docs_df, dict.fromkeys("ABCDEFGH", F.lit(True)), "lang")
