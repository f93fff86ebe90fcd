"""Parse web pages into trees of block elements, with each run of visible text as a leaf."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np

from workhorizon.llm import html_names

TEXT_TAG = "#text"
LABEL_ATTRIBUTE = "data-label"

# Block-level elements: paragraph tags contain inline text, container tags contain other blocks.
PARAGRAPH_TAGS = (
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd th caption figcaption summary".split()
)
CONTAINER_TAGS = """body div section article main header footer nav aside form fieldset dialog menu
    ul ol dl table thead tbody tfoot tr td figure details address center hgroup hr""".split()
TAGS = (TEXT_TAG, *PARAGRAPH_TAGS, *CONTAINER_TAGS)
# Elements whose content is not rendered as text, and void elements, which have no end tag.
IGNORED_TAGS = set(
    """title script style noscript template svg iframe button select textarea video audio canvas
    object datalist noembed noframes""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(TAGS)}
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_RE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class _Node(NamedTuple):
    parent: int = -1
    depth: int = 0
    tag: int = _TAG_IDS["body"]
    labelled: bool = False
    path: int = 0
    hint: int = 0
    has_class: bool = False
    chars: int = 0
    linked: int = 0
    is_stock: bool = False
    opens_extras: bool = False
    loose_id: bool = False


class _Attributes(NamedTuple):
    hint: int
    classes: str
    label: bool | None
    hidden: bool
    loose_id: bool


class Forest:
    """Columnar storage for the nodes of a batch of pages, in document order.

    Attributes:
        parent: Index of the parent node, or -1 for a page root.
        hint: Keyword bitmask: 1 for a content word, 2 for a boilerplate word.
        loose_id: Whether the id contains a boilerplate word but could be a heading slug.
        path: Path ID, shared by nodes on a page with the same tags and classes from the root.
        labelled: Whether the nearest ``data-label`` on the node or an ancestor is ``"content"``.
        texts: Text of each node listed in ``leaves``.
    """

    def __init__(self, pages: Iterable[str]):
        nodes, self.texts = [], []
        for html in pages:
            _TreeBuilder(nodes, self.texts).read(html)
        columns = np.array(nodes, np.int64).reshape(-1, len(_Node._fields)).T.copy()
        self.parent, depth, self.tag, self.labelled, path = columns[:5]
        self.hint, self.has_class, self.chars, self.linked, self.is_stock = columns[
            5:10
        ]
        self.opens_extras, self.loose_id = columns[10:]
        self.page = np.cumsum(depth == 0) - 1
        _, self.path = np.unique(self.page << 32 | path, return_inverse=True)
        self.leaves = np.flatnonzero(self.has_tag(TEXT_TAG))
        by_depth = np.argsort(depth, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.cumsum(np.bincount(depth))[:-1]
        )

    def has_tag(self, *tags: str) -> np.ndarray:
        return np.isin(self.tag, [_TAG_IDS[tag] for tag in tags])

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def under(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is true for each node or any of its ancestors."""
        mask = mask.copy()
        for level in self.levels:
            mask[level] |= mask[self.parent[level]]
        return mask


class _TreeBuilder(HTMLParser):
    """HTML parser that appends one page's nodes and texts to the given lists.

    Unmatched end tags are ignored, and unclosed elements are closed with their parent.
    """

    def __init__(self, nodes: list[_Node], texts: list[str]):
        super().__init__()
        self.nodes, self.texts = nodes, texts
        self.blocks = [len(nodes)]
        nodes.append(_Node())
        self.elements = []
        self.open_tags = Counter()
        self.open_blocks = ["body"]
        self.run = []
        self.line_start = 0
        self.linked = 0
        self.hiding = 0

    def read(self, html: str) -> None:
        self.feed(_LONG_CHAR_REF_RE.sub(r"&#\1", html.removeprefix("\ufeff")))
        self.close()
        while self.elements:
            self._end_element()
        self._end_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        hint, classes, label, hidden, has_ambiguous_id = _parse_attributes(attrs)
        if tag in ("html", "head", "body"):
            if label is not None:
                self.nodes[self.blocks[0]] = _Node(labelled=label)
            return
        is_block = tag in _TAG_IDS
        if is_block:
            while (
                current := self.open_blocks[-1]
            ) == "p" or current in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(current)
        elif hint & 2 and self.open_blocks[-1] not in PARAGRAPH_TAGS:
            is_block = True
        elif hint & 2:
            # Drop inline ads, since making them blocks would split the surrounding text.
            hidden = hidden or html_names.is_advert(classes)
        hidden = hidden or tag in IGNORED_TAGS
        is_block = is_block and not self.hiding
        if is_block:
            self._end_run()
        if tag == "br" and not self.hiding:
            self._break_line()
        if tag in VOID_TAGS:
            return
        if is_block:
            properties = {"hint": hint, "loose_id": has_ambiguous_id}
            self._add_node(
                tag if tag in _TAG_IDS else "div", classes, label, **properties
            )
            self.blocks.append(len(self.nodes) - 1)
        if tag in _TAG_IDS or tag in IGNORED_TAGS:
            self.open_blocks.append(tag)
        self.elements.append((tag, is_block, hidden))
        self.open_tags[tag] += 1
        self.hiding += hidden

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.hiding:
            self.run.append(data)
            self.linked += len(data.strip()) if self.open_tags.get("a") else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as the end of a text block."""
        if self.line_start and not "".join(self.run[self.line_start :]).strip():
            self._end_run()
        self.run.append(" ")
        self.line_start = len(self.run)

    def _end_element(self) -> str:
        tag, is_block, hidden = self.elements.pop()
        self.open_tags[tag] -= 1
        self.hiding -= hidden
        if tag in _TAG_IDS or tag in IGNORED_TAGS:
            self.open_blocks.pop()
        if is_block:
            self._end_run()
            if self.blocks.pop() == len(self.nodes) - 1:
                self.nodes.pop()
        return tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            num_chars = len(text)
            self._add_node(
                TEXT_TAG,
                chars=num_chars,
                linked=min(self.linked, num_chars),
                is_stock=html_names.is_stock(text),
                opens_extras=html_names.opens_extras(text),
            )
            self.texts.append(text)
        self.run, self.line_start, self.linked = [], 0, 0

    def _add_node(
        self, tag: str, classes: str = "", label: bool | None = None, **properties: int
    ) -> None:
        parent = self.nodes[self.blocks[-1]]
        label = parent.labelled if label is None else label
        path = crc32(f"<{tag} {classes}".encode(), parent.path)
        base_fields = self.blocks[-1], len(self.blocks), _TAG_IDS[tag]
        self.nodes.append(
            _Node(*base_fields, label, path, has_class=bool(classes), **properties)
        )


def _parse_attributes(attrs: list[tuple[str, str | None]]) -> _Attributes:
    hint = 0
    classes = ""
    label = None
    hidden = False
    has_ambiguous_id = False
    for name, value in attrs:
        if name == "class":
            classes = value or ""
        if name == "id" and html_names.may_be_heading_slug(value or ""):
            has_ambiguous_id = True
        elif name in ("class", "id", "role", "itemprop"):
            hint |= html_names.hint_of(value or "")
        elif name == LABEL_ATTRIBUTE:
            label = value == "content"
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_RE.search(value or "")
        ):
            hidden = True
    return _Attributes(hint, classes, label, hidden, has_ambiguous_id)
