"""Parse template matches into license notices using the context of the full sentence.

A license name counts only in a grant, heading or attribution, and is ignored after a negation.
Qualifiers make it an unknown license, so a near match is never reported as a known license.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from workhorizon.llm import license_templates as wording
from workhorizon.llm.license_templates import GRANT, NAME, NOTICE, TAG, UNKNOWN_LICENSE

_WORD_RE = re.compile(
    r"\d+(?:\.\d+)*|(?<=\d)\+|(?i:[al]?gpl(?=v\d))|[^\W\d_]+(?:(?<=[nN])['’][tT])?"
)
_SENTENCE_END_RE = re.compile(r"(?<!\b[vV])[.!?;][\"')]*\s|\n[^\w\n]*[\nA-Z]")
_SPDX_ID_PATTERN = r"[A-Za-z0-9](?:[\w.:-]*\w)?\+?"
_SPDX_LICENSE_RE = re.compile(
    rf"[:( \t]*({_SPDX_ID_PATTERN})(?: +(?:WITH|with) +({_SPDX_ID_PATTERN}))?"
)
_SPDX_OPERATOR_RE = re.compile(r"[) \t]+(?:AND|OR|and|or)\b")
_FIELD_SEPARATOR_RE = re.compile(r"[\"']? *[:=]")
_NUMBERED_CLAUSE_RE = re.compile(r"\W+\d[.)]\s")
_LICENSE_WORDS = {"license", "licensed"}
_NAME_SUFFIX_WORDS = _LICENSE_WORDS | wording.LINKING_WORDS | {"later", "only"}
_NEGATION_WINDOW = 8


class Match(NamedTuple):
    """A template match. Its span is in word indices, or in code points for a final notice."""

    license: str
    start: int
    end: int
    saving: float
    missing_words: list[str]
    added_words: list[str]
    kind: str


class Passage:
    """A text tokenized into normalized words, with stop words removed."""

    def __init__(self, text: str):
        normalized = (
            (_normalize_word(word[0]), *word.span()) for word in _WORD_RE.finditer(text)
        )
        tokens = [token for token in normalized if token[0] not in wording.STOP_WORDS]
        self.text = text
        self.words, self.starts, self.ends = (
            map(list, zip(*tokens)) if tokens else ([], [], [])
        )

    def opens_sentence(self, index: int) -> bool:
        """Return whether the word at ``index`` starts a sentence.

        Notices are often wrapped, so a single line break counts only before an uppercase letter.
        """
        if not 0 < index < len(self.words):
            return True
        boundary = _SENTENCE_END_RE.search(
            self.text, self.ends[index - 1], self.starts[index] + 1
        )
        return bool(boundary) and self.words[index - 1] not in wording.LINKING_WORDS

    def opens_clause(self, index: int) -> bool:
        if self.opens_sentence(index):
            return True
        return not set(",(|").isdisjoint(
            self.text[self.ends[index - 1] : self.starts[index]]
        )

    def is_negated(self, index: int, unparsed_start: int) -> bool:
        """Check the last few unparsed words before ``index``, within its clause, for a negation."""
        window_start = max(unparsed_start, index - _NEGATION_WINDOW)
        while index > window_start and not self.opens_clause(index):
            index -= 1
            if self.words[index] in ("and", "but"):
                return False
            if self.words[index] in wording.NEGATIONS:
                return True
        return False

    def located(self, match: Match) -> Match:
        return match._replace(
            start=self.starts[match.start], end=self.ends[match.end - 1]
        )


def parse_notices(passage: Passage, matches: Mapping[int, Match]) -> Iterator[Match]:
    """Yield notices in text order, given non-overlapping matches keyed by starting word index."""
    unparsed_start = 0
    for index, match in sorted(matches.items()):
        if index < unparsed_start:
            continue
        if match.kind == TAG:
            yield from _parse_spdx_expression(passage, match)
        elif _can_start_statement(passage, match):
            is_negated = passage.is_negated(index, unparsed_start)
            notices, unparsed_start = _parse_statement(passage, match, matches)
            yield from () if is_negated else map(passage.located, notices)


def _can_start_statement(passage: Passage, match: Match) -> bool:
    words = passage.words[match.start : match.end]
    if match.kind == NAME:
        context = passage.words[match.start : match.end + 1]
        has_license_cue = words[:2] == ["cc", "by"] or not _LICENSE_WORDS.isdisjoint(
            context
        )
        return has_license_cue and passage.opens_clause(match.start)
    return words != ["license"] or bool(
        _FIELD_SEPARATOR_RE.match(passage.text, passage.ends[match.start])
    )


def _parse_statement(
    passage: Passage, first_match: Match, matches: Mapping[int, Match]
) -> tuple[list[Match], int]:
    """Return the licenses in the statement starting at ``first_match``, and its end index."""
    mentions = [(first_match, [])]
    index = first_match.end
    while not passage.opens_sentence(index) or (
        index == first_match.end and first_match.kind == GRANT
    ):
        match = matches.get(index)
        starts_statement = (
            match and match.kind != NAME and _can_start_statement(passage, match)
        )
        if starts_statement or index == len(passage.words):
            break
        if match and match.kind == NAME:
            is_negated = passage.is_negated(index, mentions[-1][0].end)
            mentions.append((match._replace(kind=GRANT) if is_negated else match, []))
            index = match.end
        else:
            mentions[-1][1].append(passage.words[index])
            index += 1
    context = {word for _, trailing_words in mentions for word in trailing_words}
    notices = [
        _apply_qualifiers(passage, *entry, context)
        for entry in mentions
        if entry[0].kind != GRANT
    ]
    if first_match.kind == NAME:
        return (notices if context <= _NAME_SUFFIX_WORDS else []), index
    identifiers = " ".join(match.license for match, _ in mentions).lower()
    families = (
        wording.LICENSE_FAMILIES[word]
        for word in context & wording.LICENSE_FAMILIES.keys()
    )
    # "Distributed under the License" only refers to a license declared elsewhere.
    is_reference = [w for w in mentions[0][1] if w not in ("this", "terms", "of")][
        :1
    ] == ["license"]
    declares_license = (
        _LICENSE_WORDS & {*context, passage.words[first_match.start]}
        and not is_reference
    )
    if any(family not in identifiers for family in families) or (
        declares_license and not notices
    ):
        notices.insert(0, first_match._replace(license=UNKNOWN_LICENSE, end=index))
    return notices, index


def _apply_qualifiers(
    passage: Passage, match: Match, trailing_words: list[str], context: set[str]
) -> Match:
    """Adjust a match's license for qualifiers that follow it or appear elsewhere in its sentence."""
    if match.license.startswith("LicenseRef"):
        return match
    next_word = trailing_words[0] if trailing_words and match.kind == NAME else ""
    is_bsd_notice = match.kind == NOTICE and match.license.startswith("BSD")
    if (
        context & wording.RESTRICTING_WORDS
        or re.fullmatch(r"\d\d?(\.\d+)*|sa|nc|nd", next_word)
        or (
            is_bsd_notice
            and _NUMBERED_CLAUSE_RE.match(passage.text, passage.ends[match.end - 1])
        )
    ):
        return match._replace(license=UNKNOWN_LICENSE)
    base_id = match.license.removesuffix("-only").removesuffix("-or-later")
    if "GPL" in base_id and not {"later", "newer", "higher"}.isdisjoint(trailing_words):
        return match._replace(license=f"{base_id}-or-later")
    if "GPL" in base_id and next_word == "only":
        return match._replace(license=f"{base_id}-only")
    return match


def _parse_spdx_expression(passage: Passage, tag: Match) -> Iterator[Match]:
    """Yield each license as declared in an SPDX expression."""
    offset = passage.ends[tag.end - 1]
    while term := _SPDX_LICENSE_RE.match(passage.text, offset):
        identifier = wording.IDENTIFIERS.get(term[1].lower(), term[1]).replace(
            "+", "-or-later"
        )
        license = f"{identifier} WITH {term[2]}" if term[2] else identifier
        yield tag._replace(license=license, start=term.start(1), end=term.end())
        if not (operator := _SPDX_OPERATOR_RE.match(passage.text, term.end())):
            return
        offset = operator.end()


def _normalize_word(word: str) -> str:
    word = word.lower().replace("licence", "license").removesuffix(".0")
    return (
        "not"
        if word.endswith(("'t", "’t", "cannot"))
        else "later" if word == "+" else word
    )
