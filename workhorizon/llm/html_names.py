"""Keyword heuristics that identify content and boilerplate from HTML attributes and text."""

import re
from functools import lru_cache

# Words in a class, id or role that hint at an element's purpose.
BOILERPLATE_WORDS = (
    """ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo
    banner nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
    masthead header footer foot contentinfo copyright legal sidebar side aside rail widget
    complementary related recommended popular trending share sharing social tags cookie cookies
    consent gdpr notice alert popup modal overlay newsletter subscribe signup login search comment
    comments reply replies respond responses discussion disqus""".split()
)
CONTENT_WORDS = "article content main post entry story text body prose".split()
# Layout-only words, and ambiguous boilerplate words that can also appear in article headings.
LAYOUT_WORDS = """list box wrap wrapper container area section block bar top bottom left right inner
    site page primary secondary slot links form thread""".split()
TOPIC_WORDS = (
    """advertising legal side social rail popular sharing cookies consent notice alert
    search discussion copyright gdpr""".split()
)
ADVERT_WORDS = "ad ads advert advertisement adsbygoogle sponsor sponsored promo".split()
# Headings that introduce non-article sections, such as comments or related posts.
BOILERPLATE_HEADINGS = (
    "comments,comment,replies,responses,reader comments,leave a reply,leave a comment,related,"
    "related posts,related articles,related stories,more stories,you may also like,share this"
).split(",")
# Common phrases in notices, footers, ads and comment threads. Only matched in short text nodes.
BOILERPLATE_PHRASES = (
    "©,copyright,all rights reserved,privacy policy,terms of use,cookies,advertisement,sponsored,"
    "subscribe,newsletter,sign up,log in,share,related,read more,comments,reply,wrote:,says:"
).split(",")
MAX_BOILERPLATE_CHARS = 250

_HINT_BITS = dict.fromkeys(CONTENT_WORDS, 1) | dict.fromkeys(BOILERPLATE_WORDS, 2)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BOILERPLATE_PHRASE_RE = re.compile(
    rf"(?<!\w)(?:{'|'.join(BOILERPLATE_PHRASES)})(?![a-z])"
)
_KNOWN_WORDS = {*_HINT_BITS, *LAYOUT_WORDS}
_COMPOUND_WORD_RE = re.compile(f"({'|'.join(sorted(_KNOWN_WORDS))})" * 2)
_BOILERPLATE_HEADING_RE = re.compile(
    rf"(?:\d+ |no |one )?(?:{'|'.join(BOILERPLATE_HEADINGS)})[\W\d]*", re.I
)


@lru_cache(maxsize=10_000)
def hint_of(name: str) -> int:
    """Return the keyword bitmask of a class, id or role: 1 = content, 2 = boilerplate, 3 = both."""
    return sum({_HINT_BITS.get(token, 0) for token in _tokenize_name(name)})


def may_be_heading_slug(name: str) -> bool:
    """Whether an id with a clutter word could be made from a heading, as ``side-effects`` is."""
    tokens = _tokenize_name(name)
    is_structural = tokens <= _KNOWN_WORDS and (
        len(tokens) > 1 or tokens.isdisjoint(TOPIC_WORDS)
    )
    return bool(hint_of(name) & 2) and not is_structural


def is_advert(name: str) -> bool:
    return not _tokenize_name(name).isdisjoint(ADVERT_WORDS)


def is_stock(text: str) -> bool:
    return len(text) <= MAX_BOILERPLATE_CHARS and bool(
        _BOILERPLATE_PHRASE_RE.search(text.lower())
    )


def opens_extras(text: str) -> bool:
    return bool(_BOILERPLATE_HEADING_RE.fullmatch(text))


def _tokenize_name(name: str) -> set[str]:
    """Return a name's lowercase tokens, splitting two-keyword compounds such as ``commentlist``."""
    tokens = set()
    for token in map(str.lower, _NAME_WORD_RE.findall(name)):
        compound = token not in _KNOWN_WORDS and _COMPOUND_WORD_RE.fullmatch(token)
        tokens.update(compound.groups() if compound else [token])
    return tokens
