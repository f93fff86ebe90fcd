"""Find credentials in documents using a trigram index and built-in Spark functions.

Each rule's regex is converted to a Boolean trigram query. The index returns candidate documents
for that query, and only those are scanned. A rule with no required trigrams scans all documents.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import fits_broadcast, materialize
from workhorizon.llm.columns import evaluate_once, text_or_empty, unwrap_rows, wrap_rows
from workhorizon.llm.membership import split_by_bloom_filter
from workhorizon.llm.trigram_index import (
    bit_of,
    posting_block_id,
    build_trigram_index,
    candidate_blocks,
)
from workhorizon.llm.trigram_query import MATCH_ALL, trigram_query
from workhorizon.operators.joins import join_lookup
from workhorizon.operators.reshape import union_all


class SecretRule(NamedTuple):
    """A secret detection rule. ``pattern`` is a Java regex that must not match the empty string.

    ``group`` is the capture group containing the secret, and must end where the match ends. A match
    whose secret is shorter than ``min_length`` characters is dropped, but scanning still resumes
    after it. The reported span covers only the secret, for redaction, unless ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Credential assignments, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of widely used tokens and keys.
FORMAT_RULES = (
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer +([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\w\s+/=]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start`` and ``end`` of each detected secret.

    Offsets are zero-based code points, and ``end`` is exclusive. Each rule's matches are leftmost
    and non-overlapping, but matches from different rules may overlap. Secrets are sorted by start,
    then by rule order. ``index`` is a saved :func:`build_trigram_index` of the same documents.

    Null or empty text has no secrets. Rows with duplicate or null ids share candidate status, but
    each is scanned separately, including exact duplicates. Other columns pass through.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    doc_id = F.col("doc_id")
    rows = wrap_rows(docs, block=posting_block_id(doc_id), bit=bit_of(doc_id))
    if queries:
        index = build_trigram_index(docs) if index is None else index
        rows = _with_candidate_bitmaps(
            rows, materialize(candidate_blocks(index, list(queries.values())))
        )
    is_candidate = {
        rule: F.col("candidates")[query_idx].bitwiseAND(F.col("bit")) != 0
        for query_idx, rule in enumerate(queries)
    }
    text = F.col("row.text")
    matches_by_rule = [
        F.when(
            is_candidate.get(rule, True) & text.rlike(rule.pattern),
            _find_rule_matches(text, rule, rule_idx),
        )
        for rule_idx, rule in enumerate(rules)
    ]
    matches = F.sort_array(F.flatten(F.array_compact(F.array(*matches_by_rule))))
    return unwrap_rows(rows, secrets=F.transform(matches, lambda match: match.secret))


def redact(
    text: Column | str, secrets: Column | str, placeholder: str = "[secret]"
) -> Column:
    """Replace each run of overlapping ``secrets`` with ``placeholder``. Null text becomes empty."""
    secrets = F.col(secrets) if isinstance(secrets, str) else secrets

    def build_redacted_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def get_preceding_text(secret: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                (i == 0) | (secret.start > prev_end), slice_text(prev_end, secret.start)
            )

        suffix = slice_text(F.coalesce(F.array_max(max_ends), F.lit(0)), F.size(chars))
        return F.array_join(
            F.array_append(F.transform(secrets, get_preceding_text), suffix),
            placeholder,
        )

    chars = F.regexp_extract_all(text_or_empty(text), F.lit("(?s)."), 0)
    max_ends = _prefix_scan(secrets["end"], F.greatest)
    return evaluate_once(
        chars,
        lambda chars: evaluate_once(
            max_ends, lambda max_ends: build_redacted_text(chars, max_ends)
        ),
    )


def _with_candidate_bitmaps(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each row to its materialized candidate bitmaps.

    If they are too large to broadcast, a Bloom filter limits the shuffle to likely candidates.
    """
    if fits_broadcast(blocks):
        return join_lookup(rows, blocks, ["block"])
    bit_masks = F.transform(F.sequence(F.lit(0), F.lit(63)), bit_of)
    any_rule_bitmap = F.aggregate(
        "candidates", F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b)
    )
    block_bits = blocks.select("block", any_rule_bitmap.alias("any")).withColumn(
        "bit", F.explode(bit_masks)
    )
    non_candidates, likely_candidates = split_by_bloom_filter(
        rows, block_bits.filter("any & bit <> 0"), ["block", "bit"]
    )
    return union_all(
        [non_candidates, join_lookup(likely_candidates, blocks, ["block"])]
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return a rule's matches as structs that sort by start offset, then by rule index.

    Each end offset is the cumulative length of the matches so far and the gaps before them.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    offset_deltas = F.zip_with(
        F.split(text, pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def get_span_length(match: Column, value: Column) -> Column:
        span_text = match if rule.whole_match else value
        return F.when(F.length(value) >= rule.min_length, F.length(span_text))

    def build_match_struct(length: Column, end: Column) -> Column:
        start = (end - length).alias("start")
        secret = F.struct(F.lit(rule.kind).alias("kind"), start, end.alias("end"))
        sortable = F.struct(
            start, F.lit(rule_idx).alias("place"), secret.alias("secret")
        )
        return F.when(length.isNotNull(), sortable)

    lengths = F.zip_with(
        matches, F.regexp_extract_all(text, pattern, rule.group), get_span_length
    )
    ends = _prefix_scan(F.array_compact(offset_deltas), lambda a, b: a + b)
    return F.array_compact(F.zip_with(lengths, ends, build_match_struct))


def _prefix_scan(numbers: Column, combine) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative numbers.

    Uses stride doubling (Hillis-Steele), because appending one element at a time is quadratic.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(numbers: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers) + 1)))
        return F.aggregate(steps, numbers, apply_step)

    return evaluate_once(numbers, scan)
