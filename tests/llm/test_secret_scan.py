import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.support import assert_rows_equal, rows_of
from workhorizon.execution import materialize
from workhorizon.llm.queries import document_secrets
from workhorizon.llm.secret_scan import GENERIC_RULES, RULES, redact, scan_secrets
from workhorizon.llm.trigram_index import (
    PIECE_BYTES,
    build_trigram_index,
    candidate_blocks,
)
from workhorizon.llm.trigram_query import MATCH_ALL, trigram_query

# All credentials in this file are fake test values.
AWS_ACCESS_KEY = "AKIA" + "X7" * 8
HEX = "0123456789abcdef" * 2
PROVIDER_TOKENS = {
    "github": "ghp_" + "Zz" * 18,
    "slack": "xoxb-" + "Zz" * 6,
    "stripe": "sk_live_" + "Zz" * 9,
    "google": "AIza" + "Z" * 35,
    "jwt": "eyJZzZzZzZz.eyJZzZzZzZz.ZzZzZzZz",
    "bearer": "Bearer " + "Zz" * 12,
    "url_password": "db://user:madeup@host",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nZzZz\n-----END TEST PRIVATE KEY-----",
}

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "bca", "[ab]", "[^a]", "[a-c]", ".", "é", r"\b"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}"])).map(
            lambda p: "(?:{}){}".format(*p)
        ),
    ),
    max_leaves=6,
)


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def brute_force_spans(text):
    """Return the secret spans found by running every rule on the full text, without an index."""
    spans = sorted(
        (
            match.start(0 if rule in GENERIC_RULES else rule.group),
            rule_idx,
            rule.kind,
            match.end(),
        )
        for rule_idx, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def test_shuffles_only_candidate_texts_when_broadcast_disabled(
    spark, configure, prose, writes
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (n, prose(9) + f" {AWS_ACCESS_KEY}" * (n % 50 == 0) + f" {HEX}" * (n == 7))
        for n in range(900)
    ]
    result_df = scan_secrets(
        spark.createDataFrame(
            [*rows, (None, AWS_ACCESS_KEY)], "doc_id long, text string"
        )
    )
    assert_rows_equal(
        result_df.groupBy("secrets.kind").count(),
        [(["access"], 19), (["hex"], 1), ([], 881)],
    )
    written_dfs = [spark.read.parquet(path) for path in writes]
    (shuffled_count,) = (df.count() for df in written_dfs if "row" in df.columns)
    assert 19 <= shuffled_count < 60


def test_matches_brute_force_on_sample_data(spark, folder, sample_docs, capsys):
    result_df = document_secrets(spark, folder)
    expected = [
        (doc_id, *brute_force.scan_generic_secrets(text, whole_match=True))
        for doc_id, text in sample_docs
    ]
    assert_rows_equal(
        result_df,
        [
            (*row, brute_force_spans(text))
            for row, (_, text) in zip(expected, sample_docs)
        ],
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [(1, f'😀 Token = "{HEX}"'), (2, "password=12345 secret:123456")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(1, 1, 0, 1, "assign:2:43,hex:11:43"), (2, 1, 0, 0, "assign:15:28")]
    assert_rows_equal(
        document_secrets(spark, str(tmp_path)),
        [(*counts, brute_force.sha256(spans), spans) for *counts, spans in expected],
    )


@settings(deadline=None, max_examples=400)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "B", "abc", "cab", "bca", "é", " "]), max_size=6),
)
def test_trigram_query_has_no_false_negatives(pattern, parts):
    if re.search(pattern, text := "".join(parts)):
        assert matches_query(trigram_query(pattern), text)


def test_only_hex_rule_has_no_required_trigram():
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert trigram_query("[a[bc]]def") == trigram_query("(?x)a b c") == MATCH_ALL
    assert trigram_query(r"\p{L}abc").trigrams() == {"abc"}


def test_parses_patterns_as_java_regex(spark):
    matches = [
        (r"key\0101", "keyA"),
        (r"\Qa.b\E+cd", "a.bbcd"),
        (r"(?<name>key)-\d", "key-1"),
        (r"(key)\1\x41bc", "keykeyAbc"),
        (r"key\vid", "key\nid"),
        (r"k[\]\-]y[]x]z", "k-y]z"),
        ("(?iu)secret", "\u017fecret"),
        ("(?x) k e y", "key"),
        ("k[a-f&&e]y", "key"),
        ("ke(?!xyz)y{0,2}s(?<=es)", "kes"),
        ("(?>ab|cd)++e{2}", "abcdee"),
    ]
    df = spark.createDataFrame(matches, "pattern string, text string")
    assert df.filter("text NOT RLIKE pattern").collect() == []
    assert [
        pattern
        for pattern, text in matches
        if not matches_query(trigram_query(pattern), text)
    ] == []
    assert not matches_query(trigram_query(r"(?<name>key)-\d"), "kay-1")


def test_postings_are_intersected_per_document(spark):
    texts = [
        (0, "a TOKEN"),
        (1, "toke"),
        (2, "ken"),
        (63, "api_key"),
        (64, "nothing"),
        (-1, "passwd"),
    ]
    index = build_trigram_index(
        spark.createDataFrame(texts, "doc_id bigint, text string")
    )
    blocks = candidate_blocks(index, [trigram_query("(?i)token|api_?key|passw(or)?d")])
    assert_rows_equal(blocks, [(0, [1 - 2**63]), (-1, [-(2**63)])])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_edge_case_documents(
    with_clashing_columns, collect_intact, odd_docs, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    texts = [
        f"😀é Token = \"{HEX}\" API_KEY':'{AWS_ACCESS_KEY}' {AWS_ACCESS_KEY[:-1]} {HEX[:23]}",
        "token:token:abcdefgh secret=12345 secret=123456 toKen\t=abcdefg toKen=abcdefg",
        *(" " * (PIECE_BYTES - shift) + AWS_ACCESS_KEY for shift in range(5)),
        f"{odd_docs[4][1]} passwd:{HEX}",
        f"{HEX} " * 20_000,
    ]
    docs = [*odd_docs, *enumerate(texts), (None, texts[0]), (105, texts[0])]
    rows = collect_intact(scan_secrets(with_clashing_columns(docs), GENERIC_RULES))
    assert len(rows) == len(docs)
    for row in rows:
        spans = ",".join("{}:{}:{}".format(*secret) for secret in row.secrets)
        assert (
            brute_force.sha256(spans) == brute_force.scan_generic_secrets(row.text)[-1]
        )


def test_detects_and_redacts_secrets_with_materialized_index(spark):
    texts = [f"é {secret} ." for secret in PROVIDER_TOKENS.values()] + [
        f"token={HEX}, {AWS_ACCESS_KEY}",
        "no",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    result_df = scan_secrets(
        docs, index=materialize(build_trigram_index(docs))
    ).orderBy("doc_id")
    kinds, redacted = zip(
        *rows_of(result_df.select("secrets.kind", redact("text", "secrets", "#")))
    )
    assert kinds == (*zip(PROVIDER_TOKENS), ("assign", "hex", "access"), (), ())
    assert redacted[5:] == (
        "é Bearer # .",
        "é db://user:#@host .",
        "é # .",
        "token=#, #",
        "no",
        "",
    )


def test_empty_table(with_clashing_columns):
    assert scan_secrets(with_clashing_columns([])).collect() == []
