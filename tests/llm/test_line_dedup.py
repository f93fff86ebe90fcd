from collections import Counter

import pytest

from tests.llm import brute_force
from tests.support import assert_rows_equal
from workhorizon.llm.line_dedup import extract_host, remove_boilerplate
from workhorizon.llm.queries import text_without_boilerplate

PAGES_SCHEMA = "doc_id bigint, site string, text string"


def test_sample_corpus_matches_brute_force(spark, folder, table_rows, capsys):
    expected = list(
        brute_force.without_boilerplate(
            table_rows("documents", "doc_id", "source", "text")
        )
    )
    assert any(row[3] for row in expected)
    cleaned_df = text_without_boilerplate(spark, folder)
    assert_rows_equal(cleaned_df, expected)
    cleaned_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_handles_edge_case_pages(
    with_clashing_columns, collect_intact, odd_docs, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    long_text = "\n".join(map(str, range(20_000)))
    pages = [(doc_id, "odd", text) for doc_id, text in odd_docs]
    pages += [
        (n, "big", f"Menu\n\nown {n}" + "\nAt the limit" * (n < 5)) for n in range(100)
    ]
    pages += [(n, "small", f" At the limit\r\nown {n}\nAt the limit") for n in range(3)]
    pages += [(n, None, "Menu") for n in range(3)] + [
        (n, "tiny", "Menu\nMenu\nMenu") for n in range(2)
    ]
    pages += [(n, "long", f"{long_text}\nown {n}") for n in range(3)]
    rows = collect_intact(
        remove_boilerplate(with_clashing_columns(pages, PAGES_SCHEMA), "site")
    )
    actual = Counter(
        (row.doc_id, row.site, row.n_lines, row.n_removed_lines, row.text)
        for row in rows
    )
    assert actual == Counter(brute_force.without_boilerplate(pages))
    assert (
        actual[0, "big", 4, 1, "\nown 0\nAt the limit"]
        == actual[0, "small", 3, 2, "own 0"]
        == 1
    )


def test_extracts_host_from_url(spark):
    urls_df = spark.createDataFrame(
        [("https://A.example/x",), ("not a url",), (None,)], "url string"
    )
    assert_rows_equal(
        urls_df.select(extract_host("url")), [("a.example",), (None,), (None,)]
    )


def test_empty_input_returns_no_rows(with_clashing_columns):
    assert (
        remove_boilerplate(with_clashing_columns([], PAGES_SCHEMA), "site").collect()
        == []
    )
