import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.support import assert_rows_equal
from workhorizon.llm import wu_manber
from workhorizon.llm.decontamination import find_contamination
from workhorizon.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_sample_corpus_matches_brute_force(spark, folder, table_rows, sample_docs):
    expected = list(
        brute_force.contamination(
            sample_docs, table_rows("benchmark", "item_id", "text")
        )
    )
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_contamination(spark, folder), expected)


@settings(deadline=None)
@given(st.integers(1, 6), st.integers(2, 5), st.integers(0, 900), st.integers(0, 2**32))
def test_shifts_never_skip_a_match(width, alphabet_size, length, seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(alphabet_size, size=length)
    patterns = rng.integers(alphabet_size, size=(8, width))
    sizes = wu_manber.Tables(*rng.integers(1, 300, 2))
    tables = wu_manber.Tables(*(np.zeros(size, np.uint8) for size in sizes))
    for batch in np.split(patterns, 2):
        cells = wu_manber.table_cells(batch.ravel(), np.arange(4) * width, width, sizes)
        for merge_op, table, updates in zip(wu_manber.TABLE_MERGE_OPS, tables, cells):
            merge_op.at(table, *updates)
    windows = enumerate(brute_force.sliding_windows(text, width))
    pattern_set = set(map(tuple, patterns))
    expected = {start for start, window in windows if window in pattern_set}
    assert expected <= set(wu_manber.candidate_starts(text, width, tables))


@pytest.mark.parametrize("items", [3, 3000])
def test_scans_corpus_twice_and_materializes_only_candidates(
    spark, prose, writes, items
):
    benchmark = [(n, prose(30)) for n in range(items)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [(n, prose(200)) for n in range(199)] + [(199, benchmark[-1][1])]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    result_df = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        spark.createDataFrame(benchmark, BENCHMARK_SCHEMA),
    )
    assert [row.doc_id for row in result_df.collect() if row.contaminated] == [199]
    stored_dfs = [df for df in map(spark.read.parquet, writes) if "row" in df.columns]
    assert rows_read.value == 2 * len(rows) and [df.count() for df in stored_dfs] == [1]


@pytest.mark.parametrize("table_bytes", [1 << 20, 30])
def test_handles_edge_case_documents_and_benchmark_items(
    spark,
    with_clashing_columns,
    collect_intact,
    odd_docs,
    prose,
    table_bytes,
    either_join,
):
    passage = prose(30).split()
    items = [
        (10, " ".join(passage)),
        (10, " ".join(passage)),
        (9, " ".join(passage[5:20])),
        (None, "an item without id"),
        (3, "Lonely!"),
        (8, odd_docs[6][1]),
        (4, None),
        (5, "?!"),
        (6, " ".join(odd_docs[4][1].split()[-20:])),
        (7, " ".join(random.Random(2).choices("ab", k=40))),
    ]
    docs = odd_docs + [
        (1, ", ".join(passage).replace("a", "A")),
        (2, " ".join(passage[:7])),
        (3, " ".join(passage[7:19])),
        (4, f"{prose(247)} {' '.join(passage[:13])}"),
        (5, f"{prose(248)} {' '.join(passage[:13])}"),
        (6, "AN item, without_id: lonely"),
        (7, " ".join(random.Random(3).choices("ab", k=5000))),
    ]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        with_clashing_columns(docs), benchmark_df, max_table_bytes=table_bytes
    )
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            len(row.item_ids),
            brute_force.sha256(",".join(row.item_ids)),
            row.contaminated,
        )
        for row in collect_intact(result_df)
    ) == Counter(brute_force.contamination(docs, items))


def test_handles_empty_inputs(spark, with_clashing_columns):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    result_df = find_contamination(
        with_clashing_columns([(1, "two words")]), empty_benchmark_df
    )
    assert_rows_equal(
        result_df.select("n_words", "hit_spans", "contaminated"), [(2, [], False)]
    )
    assert (
        find_contamination(with_clashing_columns([]), empty_benchmark_df).collect()
        == []
    )
