"""Tests for batch row decoding against the XML parser. Edge-case and malformed XML is synthetic."""

import math
from io import BytesIO
from xml.etree.ElementTree import ParseError, fromstring

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import build_row_xml
from workhorizon.sources import xlsx, xlsx_batches

SHARED_STRINGS = xlsx.SharedStrings(
    fromstring('<s xmlns="x"><si><t>é</t></si><si><t/></si></s>')
)
TEXTS = [
    "",
    " é😀\n",
    "&amp;lt; &lt;&#13;",
    "_x0041_ _x005F_x0041_",
    "a\r\nb",
    "&#65;",
    '"s">',
]
NUMBERS = [
    "0",
    "-0.0",
    "1.5E-7",
    "9007199254740993",
    "0.1",
    "4.9e-324",
    "1e999",
    "1e-999",
]
CELL_XML_SUFFIXES = [
    *(f' t="inlineStr"><is><t>{text}</t></is></c>' for text in TEXTS),
    *(f"><v>{number}</v></c>" for number in NUMBERS),
    *(
        f' s="3" t="{cell_type}"><v>{digit}</v></c>'
        for cell_type in "ns"
        for digit in "01"
    ),
    ' t="b"><v>1</v></c>',
    ' t="e"><v>#N/A</v></c>',
    ' s="1"/>',
    "/><!-- </row> -->",
]
ROWS = st.lists(
    st.lists(
        st.tuples(
            st.sampled_from(["A", "B", "D", "Z", "AA", "BC"]),
            st.sampled_from(CELL_XML_SUFFIXES),
        ),
        max_size=4,
        unique_by=lambda cell: cell[0],
    ).map(
        lambda cells: sorted(cells, key=lambda cell: (cell[0] != "A", cell[0] == "BC"))
    ),
    max_size=8,
)


def build_worksheet_xml(rows_xml: bytes) -> BytesIO:
    return BytesIO(xlsx.TAB_START + rows_xml + xlsx.TAB_END)


def parse_in_batches(rows_xml: bytes) -> list[tuple]:
    batches = xlsx_batches.read_non_empty_rows(
        build_worksheet_xml(rows_xml), SHARED_STRINGS
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@settings(deadline=None, max_examples=500)
@given(ROWS, st.sampled_from([200, 300, 1 << 20]))
def test_batch_decoding_matches_xml_parser(rows, chunk_size):
    rows_xml = "".join(
        f'<row r="{n}">'
        + "".join(f'<c r="{column}{n}"{suffix}' for column, suffix in cells)
        + "</row>"
        for n, cells in enumerate(rows, 1)
    ).encode()
    parsed = (
        row[1:]
        for row in xlsx.parse_rows(
            build_worksheet_xml(rows_xml), SHARED_STRINGS, math.nan
        )
    )
    expected = [
        (texts, numbers) for texts, numbers in parsed if set(texts + numbers) - {None}
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(xlsx_batches, "STRETCH_BYTES", chunk_size)
        assert repr(parse_in_batches(rows_xml)) == repr(expected)


def test_simple_rows_bypass_row_by_row_parser(monkeypatch):
    parse, parsed = xlsx.parse_rows, []

    def parse_spy(*args, **kwargs):
        parsed.extend(parse(*args, **kwargs))
        return parsed

    monkeypatch.setattr(xlsx, "parse_rows", parse_spy)
    rows_xml = "".join(
        build_row_xml(n, [f"a & {n}", n / 4]) for n in range(1, 30_001)
    ).encode()
    assert parse_in_batches(rows_xml) == [
        ([f"a & {n}", None], [None, n / 4]) for n in range(1, 30_001)
    ]
    assert not parsed


@pytest.mark.parametrize(
    "damage", [b"\xff", b"\x01", b"&", b"<", b"]]>", b"\xef\xbf\xbe"]
)
def test_malformed_xml_in_simple_rows_raises_parse_error(damage):
    with pytest.raises(ParseError):
        parse_in_batches(build_row_xml(1, ["?"]).encode().replace(b"?", damage))
