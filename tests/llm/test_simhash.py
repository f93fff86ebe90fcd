import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import assert_rows_equal, rows_of
from workhorizon.execution import materialize
from workhorizon.llm import golay, simhash
from workhorizon.llm.membership import split_by_bloom_filter
from workhorizon.llm.queries import near_duplicates


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def random_bit_mask(rng, num_bits, among=64):
    return sum(1 << pos for pos in rng.sample(range(among), num_bits))


def test_matches_brute_force_on_sample_data(spark, folder, sample_docs):
    assert_rows_equal(
        near_duplicates(spark, folder), brute_force.find_near_duplicates(sample_docs)
    )


def test_golay_code_is_perfect_and_yields_one_or_six_keys(spark):
    keys = spark.range(1 << 11).select(
        golay.codeword_indices(F.col("id") + (77 << 11)).alias("keys")
    )
    assert_rows_equal(
        keys.groupBy(F.size("keys")).count(), [(1, 1 + 23 + 253), (6, 1771)]
    )


@pytest.mark.parametrize("distance", range(6))
def test_fingerprints_within_hamming_distance_share_a_key(spark, distance):
    rng = random.Random(distance)
    errors = [random_bit_mask(rng, distance) for _ in range(2000)]
    if distance == 2:
        errors = [1 << a | 1 << b for a, b in combinations(range(64), 2)]
    rows = [
        (to_signed_int64(rng.getrandbits(64)), to_signed_int64(error))
        for error in errors
    ]
    pairs = spark.createDataFrame(rows, "a bigint, error bigint").selectExpr(
        "a", "a ^ error AS b"
    )
    segment_matches = F.zip_with(
        *(simhash.split_ring_segments(F.col(side), 64, distance) for side in "ab"),
        lambda a, b: (a.segment == b.segment) & F.arrays_overlap(a.indices, b.indices),
    )
    assert pairs.filter(~F.array_contains(segment_matches, True)).count() == 0


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(2, 10_000), (2, 4), (1, 4), (3, 4)]
)
def test_near_duplicate_pairs_match_brute_force(spark, distance, bucket_limit):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(30)]
    fingerprints = {
        to_signed_int64(centres[0] ^ random_bit_mask(rng, 6, among=22))
        for _ in range(500)
    }
    fingerprints |= {
        to_signed_int64(rng.choice(centres) ^ random_bit_mask(rng, rng.randrange(4)))
        for _ in range(300)
    }
    df = materialize(
        spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint bigint")
    )
    pairs = rows_of(simhash.find_near_duplicate_pairs(df, distance, bucket_limit))
    expected = brute_force.find_hamming_pairs(sorted(fingerprints), distance)
    assert sorted(pairs) == expected


def test_edge_case_documents(with_clashing_columns, collect_intact, odd_docs):
    rows = odd_docs + [
        (1, "One"),
        (2, "oNE"),
        (3, "É two"),
        (4, "é two"),
        (None, "all alone"),
    ]
    docs = with_clashing_columns(rows)
    expected = list(brute_force.find_near_duplicates(rows))
    groups = simhash.near_duplicate_groups(docs)
    assert_rows_equal(
        groups.selectExpr("doc_id", "printf('%016x', fingerprint)", "component_id"),
        expected,
    )
    deduplicated = collect_intact(simhash.drop_near_duplicates(docs))
    actual = sorted(
        (f"{brute_force.simhash_fingerprint(row.text):016x}", row.doc_id)
        for row in deduplicated
    )
    assert actual == sorted({row[1:] for row in expected})


def test_deduplication_shuffles_texts_once(with_clashing_columns, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    simhash.drop_near_duplicates(with_clashing_columns([(1, "a text")])).explain(
        "formatted"
    )
    assert len(re.findall(r"Exchange\nInput.*\brow#", capsys.readouterr().out)) == 1


@pytest.mark.parametrize(("max_words", "most_doubtful"), [(1 << 20, 2300), (3, 20_000)])
def test_bounded_bloom_filter_has_no_false_negatives(spark, max_words, most_doubtful):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 10)
    unmatched, candidates = map(
        rows_of, split_by_bloom_filter(df, keys_df, ["id"], max_words)
    )
    assert sorted(unmatched + candidates) == rows_of(df)
    assert set(rows_of(keys_df)) <= set(candidates) and len(candidates) <= most_doubtful


def test_empty_table(with_clashing_columns):
    assert simhash.near_duplicate_groups(with_clashing_columns([])).collect() == []
