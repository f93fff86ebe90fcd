import json
import os
import random
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.support import assert_rows_equal
from workhorizon.llm import tokenization
from workhorizon.llm.bin_search import best_fit_decreasing, improve_by_swaps
from workhorizon.llm.packing import assemble_sequences, pack_chunks
from workhorizon.llm.queries import packed_documents
from workhorizon.llm.tokenization import tokenize_into_pieces


def validate_and_count_excess_sequences(rows, capacity):
    """Assert that sequences are contiguous and within capacity; return the count above the lower bound."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences) - -(-sum(row.length for row in rows) // capacity)


def test_sample_corpus_is_tokenized_exactly_and_packed_near_optimally(
    spark, folder, sample_docs, tokenizer_file
):
    rows = packed_documents(spark, folder).collect()
    expected = brute_force.tokenize_and_chunk(
        sample_docs, Tokenizer.from_file(tokenizer_file)
    )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert validate_and_count_excess_sequences(rows, 4096) <= 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_handles_edge_case_documents(
    with_clashing_columns, odd_docs, tokenizer_file, name
):
    path = os.path.join(os.path.dirname(tokenizer_file), name)
    edge_cases = ["a " * 4095, "a " * 4096, "x<|endoftext|>y 'S it's", "ΟΔΟΣ é ́e İ"]
    edge_cases.append(" ".join(f"{c} A{c}. {c}{c}b," for c in map(chr, range(0x600))))
    docs = [*odd_docs, *enumerate(edge_cases)]
    chunks_df = tokenize_into_pieces(
        with_clashing_columns(docs).coalesce(2), path, 1, 4096
    )
    expected = brute_force.tokenize_and_chunk(docs, Tokenizer.from_file(path))
    assert_rows_equal(chunks_df.withColumn("ids", F.crc32("ids")), expected)


def test_reencodes_words_after_cache_eviction_or_collision(
    with_clashing_columns, prose, tokenizer_file, monkeypatch, configure
):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 30)
    monkeypatch.setattr(tokenization, "WORD_SLOTS", 16)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    vocabulary = prose(60).split()
    rng = random.Random(0)
    docs = [(doc_id, " ".join(rng.choices(vocabulary, k=20))) for doc_id in range(30)]
    chunks_df = tokenize_into_pieces(
        with_clashing_columns(docs).coalesce(1), tokenizer_file, 1, 4096
    )
    expected = brute_force.tokenize_and_chunk(docs, Tokenizer.from_file(tokenizer_file))
    assert_rows_equal(chunks_df.withColumn("ids", F.crc32("ids")), expected)


def test_chunks_round_trip_through_assembled_sequences(
    with_clashing_columns, prose, tokenizer_file
):
    docs_df = with_clashing_columns([(n, prose(n)) for n in range(40)]).coalesce(1)
    packed_df = pack_chunks(tokenize_into_pieces(docs_df, tokenizer_file, 1, 64), 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        assert ids[row.offset : row.offset + row.length].tobytes() == row.ids


def test_sharded_packing_handles_duplicate_and_unpackable_rows(
    with_clashing_columns, collect_intact
):
    lengths = (
        [30] * 1000 + random.Random(0).choices(range(1, 101), k=2000) + [None, 0, 101]
    )
    chunks_df = with_clashing_columns(
        [(None, length) for length in lengths], "doc_id bigint, length int"
    )
    rows = collect_intact(pack_chunks(chunks_df, capacity=100, shard_pieces=500))
    assert len(rows) == len(lengths)
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 101}
    assert (
        validate_and_count_excess_sequences(
            [row for row in rows if row.sequence_id is not None], 100
        )
        <= 70
    )


def test_packing_is_independent_of_partitioning(spark):
    rows = list(enumerate(random.Random(1).choices(range(1, 60), k=900)))
    chunks_df = spark.createDataFrame(rows + rows[:50], "doc_id bigint, length int")
    first_df, second_df = (
        pack_chunks(df, 100, 200)
        for df in (chunks_df.coalesce(1), chunks_df.repartition(7))
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_multiword_token_is_not_split(with_clashing_columns, tokenizer_file, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    path = str(tmp_path / "tokenizer.json")
    assert tokenization.supports_wordwise_encoding(json.loads(tokenizer.to_str()))
    tokenizer.add_tokens(["ice cream"])
    tokenizer.save(path)
    docs = [(1, "more ice cream, please")]
    chunks_df = tokenize_into_pieces(
        with_clashing_columns(docs).coalesce(1), path, 1, 4096
    )
    assert_rows_equal(
        chunks_df.withColumn("ids", F.crc32("ids")),
        brute_force.tokenize_and_chunk(docs, tokenizer),
    )


def test_bin_count_is_near_optimal_on_small_inputs():
    rng = random.Random(4)
    cases = [rng.choices(range(8, 26), k=9) for _ in range(150)]
    excess_bins = [
        len(improve_by_swaps(best_fit_decreasing(sizes, 50), 50))
        - brute_force.min_bin_count(sizes, 50)
        for sizes in cases
    ]
    assert set(excess_bins) <= {0, 1} and sum(excess_bins) <= 3


def test_empty_input_returns_no_rows(with_clashing_columns, tokenizer_file):
    chunks_df = tokenize_into_pieces(with_clashing_columns([]), tokenizer_file, 1, 4096)
    assert pack_chunks(chunks_df).collect() == []


def test_swaps_reduce_bin_count_after_best_fit():
    assert best_fit_decreasing([5, 4, 4, 3, 2, 2], 10) == [[5, 4], [4, 3, 2], [2]]
    assert sorted(map(sum, improve_by_swaps([[5, 4], [4, 3, 2], [2]], 10))) == [10, 10]
    sizes = random.Random(0).choices(range(800, 2000), k=3000)
    initial_bins = best_fit_decreasing(sizes, 4096)
    assert len(improve_by_swaps(initial_bins, 4096)) < 0.98 * len(initial_bins)


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_local_search_preserves_items_and_never_decreases_squared_load(sizes):
    initial_bins = best_fit_decreasing(sizes, 40)
    bins = improve_by_swaps(initial_bins, 40)
    assert sorted(chain(*bins)) == sorted(sizes)
    assert all(0 < sum(items) <= 40 for items in bins) and len(bins) <= len(
        initial_bins
    )
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )
