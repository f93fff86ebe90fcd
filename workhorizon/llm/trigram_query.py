"""Compile a regular expression into a Boolean query over the trigrams any match must contain.

See Cox, "Regular expression matching with a trigram index", 2012. Patterns use Java regex syntax,
as in Spark. Unsupported syntax imposes no constraint, so it can only add candidates.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

# A subexpression is expanded to its exact set of matches only up to this many strings.
MAX_EXACT_STRINGS = 16

_TOKEN_PATTERN = re.compile(
    r"""
      (?P<repeat>   [?*+] | \{\d+(?:,\d*)?\} ) [?+]?
    | (?P<empty>    [$^] | \\[bBAGzZ] | \(\?[idms-]+\) )
    | (?P<look>     \(\?<?[=!] )
    | (?P<open>     \((?!\?) | \(\?(?: > | <\w+> | [idms-]*: ) )
    | (?P<close>    \) )
    | (?P<bar>      \| )
    | (?P<members>  \[ \^?+ \]?+ (?: \\[^Qc] | [^][\\] )* \] )
    | (?P<wildcard> \. | \\[dDwWsShHvVRtnrf] | \\[pP]\{[^}]*\} | \\x\w{2} | \\u\w{4} | \\\d+ )
    | (?P<literal>  \\[^A-Za-z0-9] | [^\\\[({] )
    | (?P<unknown>  . )
    """,
    re.VERBOSE | re.DOTALL,
)
_CLASS_MEMBER_PATTERN = re.compile(r"\\?(.)(?:-\\?(.))?", re.DOTALL)
# Character classes with negation, intersection or named classes are not expanded.
_UNSUPPORTED_CLASS_PATTERN = re.compile(r"^\^|&&|\\[A-Za-z0-9]")


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or OR of ``terms``, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Return a query over lowercase ASCII trigrams, or ``MATCH_ALL`` if none is required."""
    tokens = list(_TOKEN_PATTERN.finditer(pattern))
    if any(token.lastgroup == "unknown" for token in tokens):
        return MATCH_ALL
    return _to_query(_parse_group(iter(tokens)))


def _parse_group(tokens: Iterator[re.Match]) -> set[str] | Query:
    """Parse alternatives up to the closing parenthesis into an exact string set or a query."""
    branches = [[]]
    for token in tokens:
        parts = branches[-1]
        match token.lastgroup:
            case "close":
                break
            case "bar":
                branches.append([])
            case "open":
                parts.append(_parse_group(tokens))
            case "look":
                _parse_group(tokens)
                parts.append({""})
            case "empty":
                parts.append({""})
            case "literal":
                parts.append(_expand_char_range(token[0][-1]))
            case "members":
                parts.append(_expand_char_class(token[0][1:-1]))
            case "repeat" if parts:
                parts.append(_analyze_repetition(parts.pop(), token["repeat"]))
            case _:
                parts.append(MATCH_ALL)
    return _analyze_alternation(list(map(_analyze_concatenation, branches)))


def _analyze_concatenation(parts: Iterable[set[str] | Query]) -> set[str] | Query:
    """Return the exact set of strings the concatenated parts match if it is small, else a query."""
    conjuncts, exact_strings = [], {""}
    for part in parts:
        if isinstance(part, Query):
            conjuncts, exact_strings = [*conjuncts, exact_strings, part], {""}
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of(map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _expand_char_range(first: str, last: str = "") -> set[str] | Query:
    codes = range(ord(first), ord(last or first) + 1)
    is_expandable = 0 < len(codes) <= MAX_EXACT_STRINGS and codes[-1] < 128
    return {chr(code).lower() for code in codes} if is_expandable else MATCH_ALL


def _expand_char_class(class_body: str) -> set[str] | Query:
    if _UNSUPPORTED_CLASS_PATTERN.search(class_body):
        return MATCH_ALL
    return _analyze_alternation(
        [
            _expand_char_range(*bounds)
            for bounds in _CLASS_MEMBER_PATTERN.findall(class_body)
        ]
    )


def _analyze_repetition(part: set[str] | Query, quantifier: str) -> set[str] | Query:
    if quantifier == "?":
        return _analyze_alternation([{""}, part])
    min_repeats = (
        int(quantifier[1:-1].partition(",")[0])
        if quantifier[0] == "{"
        else int(quantifier == "+")
    )
    return _to_query(_analyze_concatenation([part] * min(min_repeats, 3)))


def _analyze_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        exact_strings = set().union(*branches)
        if len(exact_strings) <= MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_to_query, branches))


def _to_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _all_of(terms: Iterable[str | Query]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)
