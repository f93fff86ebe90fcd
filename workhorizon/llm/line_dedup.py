"""Remove each site's boilerplate: the lines that too large a share of its pages carry.

Lines are counted as 64-bit hashes and summed before the shuffle, so neither a huge site nor a
ubiquitous line gathers in one task. Everything is a built-in expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.functions.columns import as_column
from workhorizon.llm.columns import (
    ASCII_WHITESPACE,
    evaluate_once,
    unwrap_rows,
    wrap_rows,
)
from workhorizon.operators.joins import join_computed_lookup

MAX_PAGE_SHARE = 0.05
# On a site of a few pages every line has a large share; it must also be on so many of them.
MIN_PAGES = 3


def extract_host(url: Column | str) -> Column:
    """The lower-case host of an address, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def find_boilerplate_lines(
    docs: DataFrame,
    host: Column | str,
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
    copies_count_once: bool = False,
) -> DataFrame:
    """``host``, ``line_hash``, ``pages`` and ``host_pages`` of every line that is boilerplate."""
    pages = docs.select(as_column(host).alias("host"), "text")
    hashes = F.array_distinct(
        F.array_compact(F.transform(F.split("text", "\n"), _line_hash))
    )
    if copies_count_once:
        distinct = pages.select(
            "host", hashes.alias("hashes"), F.xxhash64("text")
        ).distinct()
        pages = materialize(distinct.select("host", "hashes"))
        hashes = F.col("hashes")
    repeated = (
        pages.select("host", F.explode(hashes).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    totals = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    return join_computed_lookup(materialize(repeated), totals, ["host"]).filter(
        F.col("pages") / F.col("host_pages") > max_share
    )


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str,
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Drop from ``text`` each line that over ``max_share`` of its host's pages hold.

    It must also be on ``min_pages`` pages. Lines are compared without their outer white space, and
    count once per page. Blank lines, and lines at exactly the share, stay. Adds ``n_lines`` and
    ``n_removed_lines``. With ``copies_count_once``, a host's equal texts are counted as one page,
    so that a much-copied article is not taken for boilerplate.

    Every row is a page and comes out once, repeats included. Null hosts form one site. A null
    text stays null and has no lines; a text of nothing but boilerplate becomes empty. Other
    columns pass through.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be above 0 and at most 1")
    # However many pages a host has, this list is shorter than its mean page over ``max_share``.
    by_host = (
        find_boilerplate_lines(docs, host, max_share, min_pages, copies_count_once)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line_hash")).alias("boilerplate"))
    )
    lines = F.split("row.text", "\n")
    kept = F.filter(
        lines,
        lambda line: ~_sorted_array_contains(F.col("boilerplate"), _line_hash(line)),
    )
    pages = join_computed_lookup(
        wrap_rows(docs, host=as_column(host)), by_host, ["host"]
    ).withColumns(
        {
            "kept": kept,
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint"),
        }
    )
    return unwrap_rows(
        pages,
        text=F.array_join("kept", "\n"),
        n_lines=F.col("n_lines"),
        n_removed_lines=F.col("n_lines") - F.coalesce(F.array_size("kept"), F.lit(0)),
    )


def _line_hash(line: Column) -> Column:
    """Null for a blank line."""
    content = F.regexp_extract(
        line, rf"(?s)[^{ASCII_WHITESPACE}](?:.*[^{ASCII_WHITESPACE}])?", 0
    )
    return evaluate_once(
        content, lambda content: F.when(content != "", F.xxhash64(content))
    )


def _sorted_array_contains(values: Column, wanted: Column) -> Column:
    """Binary search, which keeps long pages with much boilerplate from costing their square."""
    halvings = F.sequence(F.floor(F.log2(F.array_size(values))), F.lit(0))

    def search(wanted: Column) -> Column:
        def advance(place: Column, halving: Column) -> Column:
            further = place + F.pow(2, halving).cast("int")
            return F.when(F.get(values, further) <= wanted, further).otherwise(place)

        return F.get(values, F.aggregate(halvings, F.lit(0), advance)) == wanted

    return F.coalesce(
        F.when(values.isNotNull(), evaluate_once(wanted, search)), F.lit(False)
    )
