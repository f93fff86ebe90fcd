"""Read a sheet's rows as Arrow batches without creating a Python object per cell.

On the fast path, chunks of plain row markup are validated with a single regex and parsed with
vectorized operations. From the first unsupported chunk onward, reading falls back to the XML parser.
The parser also reads the markup around the rows, so both paths find the same cells and corruption.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from io import BytesIO
from itertools import chain
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from workhorizon.sources import xlsx
from workhorizon.sources.workbooks import iter_row_blocks

CELLS_SCHEMA = pa.schema(
    {"texts": pa.list_(pa.string()), "numbers": pa.list_(pa.float64())}
)
STRETCH_BYTES = 1 << 20
# Cap the expanded size per chunk, since a short reference can point to a very long shared string.
MAX_SHARED_STRING_CHARS = 1 << 24

_XML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#13;": "\r",
    "&amp;": "&",
}
_WORKSHEET_START_PATTERN = re.compile(
    rb'(<\?xml version="1\.0"( encoding="(?i:UTF-8)")?( standalone="yes")?\?>)?\s*'
    rb'<worksheet xmlns="[^"<>]+"[^!?]*?<sheetData>'
)
_TEXT_PATTERN = (
    rf"(?:[^<>&\x00-\x08\x0B-\x1F\x{{FFFE}}\x{{FFFF}}]|{'|'.join(_XML_ENTITIES)})*"
)
_CELL_END_PATTERNS = (
    "/>",
    r'(?: t="n")?><v>-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?</v></c>',
    r' t="s"><v>\d{1,9}</v></c>',
    r' t="e"><v>#[A-Z0-9/!?]+</v></c>',
    f' t="inlineStr"><is><t>{_TEXT_PATTERN}</t></is></c>',
)
_CELL_PATTERN = (
    rf'<c r="[A-Z]{{1,2}}\d+"(?: s="\d+")?(?:{"|".join(_CELL_END_PATTERNS)})'
)
_PLAIN_ROWS_PATTERN = (
    rf'\A(?:<row r="\d+"(?: spans="[\d:]+")?>(?:{_CELL_PATTERN})*</row>)+\z'
)


def read_non_empty_rows(
    tab: IO[bytes], strings: xlsx.SharedStrings
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty rows in order as ``CELLS_SCHEMA`` batches. Error cells become (code, NaN)."""
    preamble, buffer = b"", tab.read(STRETCH_BYTES)
    if match := _WORKSHEET_START_PATTERN.match(buffer):
        preamble, buffer = match[0], buffer[match.end() :]
        while True:
            rows_xml, end_tag, remainder = buffer.rpartition(b"</row>")
            if (batch := _parse_plain_rows(rows_xml + end_tag, strings)) is None:
                break
            yield batch
            buffer = remainder + tab.read(STRETCH_BYTES)
    rows = xlsx.parse_rows(
        _PrefixedStream(preamble + buffer, tab), strings, error_number=math.nan
    )
    non_empty_rows = (
        row[1:] for row in rows if any(cell is not None for cell in chain(*row[1:]))
    )
    for block in iter_row_blocks(
        ((1, *cells) for cells in non_empty_rows), header_row=0
    ):
        if block["rows"]:
            yield pa.record_batch(list(zip(*block["rows"]))[1:], CELLS_SCHEMA)


class _PrefixedStream:
    """A reader that returns the prefix bytes before reading from the underlying stream."""

    def __init__(self, prefix: bytes, stream: IO[bytes]):
        self._front, self._rest = BytesIO(prefix), stream

    def read(self, size: int) -> bytes:
        return self._front.read(size) or self._rest.read(size)


def _is_plain_markup(markup: bytes) -> bool:
    try:
        text = pa.array([markup], pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return pc.match_substring_regex(text, _PLAIN_ROWS_PATTERN)[0].as_py()


def _parse_plain_rows(
    markup: bytes, strings: xlsx.SharedStrings
) -> pa.RecordBatch | None:
    """Parse complete rows on the fast path, or return None if they require the XML parser."""
    if not _is_plain_markup(markup):
        return None
    data = np.frombuffer(markup, np.uint8)
    tag_offsets = np.flatnonzero(data == ord("<"))
    tag_initials = data[tag_offsets + 1]
    cell_tags = np.flatnonzero(tag_initials == ord("c"))
    row_indices = np.cumsum(tag_initials == ord("r"))[cell_tags]
    first_char, second_char = (
        data[tag_offsets[cell_tags] + len('<c r="') + n].astype(int) - ord("A")
        for n in (0, 1)
    )
    column_indices = np.where(
        second_char < 0, first_char, (first_char + 1) * 26 + second_char
    )
    if np.any((np.diff(row_indices) == 0) & (np.diff(column_indices) <= 0)):
        return None

    is_row_end = np.diff(row_indices, append=-1) != 0
    row_offsets = np.append(0, np.cumsum(column_indices[is_row_end] + 1)).astype(
        np.int32
    )
    row_indices = np.cumsum(is_row_end) - is_row_end
    is_inline, has_value = (
        tag_initials[cell_tags + 1] == ord(initial) for initial in "iv"
    )
    has_content = is_inline | has_value
    slots = (row_offsets[row_indices] + column_indices)[has_content]
    value_tags = (cell_tags + 1 + is_inline)[has_content]
    # A cell's last attribute ends in the last letter of its type, or in a digit if it has no type.
    type_codes = data[tag_offsets[cell_tags[has_content] + 1] - len('x">')]
    is_error = type_codes == ord("e")
    is_shared = type_codes == ord("s")
    is_text = is_inline[has_content] | is_error
    bounds = np.stack(
        [tag_offsets[value_tags] + len("<v>"), tag_offsets[value_tags + 1]], axis=1
    )
    extract_contents = partial(
        _extract_cell_contents, markup, bounds, slots, row_offsets[-1]
    )

    numbers = extract_contents(~is_text & ~is_shared).cast(pa.float64())
    if pc.any(pc.is_inf(numbers)).as_py():
        return None
    if is_error.any():
        numbers = pc.if_else(extract_contents(is_error).is_valid(), math.nan, numbers)
    texts = _unescape_texts(extract_contents(is_text), markup)
    if is_shared.any():
        string_ids = extract_contents(is_shared).cast(pa.int32()).dictionary_encode()
        shared_texts = pa.array(
            [strings[index] for index in string_ids.dictionary.to_pylist()], pa.string()
        )
        if (
            pc.sum(pc.binary_length(shared_texts).take(string_ids.indices)).as_py()
            > MAX_SHARED_STRING_CHARS
        ):
            return None
        texts = pc.coalesce(texts, shared_texts.take(string_ids.indices))
    list_arrays = [
        pa.ListArray.from_arrays(row_offsets, values) for values in (texts, numbers)
    ]
    batch = pa.record_batch(list_arrays, CELLS_SCHEMA)
    return (
        batch if has_content.all() else batch.take(np.unique(row_indices[has_content]))
    )


def _extract_cell_contents(
    markup: bytes, bounds: np.ndarray, slots: np.ndarray, size: int, chosen: np.ndarray
) -> pa.Array:
    """Return the markup within each ``chosen`` cell's ``bounds`` at its slot, with nulls elsewhere."""
    offsets = np.append(bounds, len(markup)).astype(np.int32)
    slices = pa.StringArray.from_buffers(
        bounds.size, pa.py_buffer(offsets), pa.py_buffer(markup)
    )
    take_indices = np.full(size, -1)
    take_indices[slots[chosen]] = 2 * np.flatnonzero(chosen)
    return slices.take(pa.array(take_indices, mask=take_indices < 0))


def _unescape_texts(texts: pa.Array, markup: bytes) -> pa.Array:
    if b"&" in markup:
        for entity, character in _XML_ENTITIES.items():
            texts = pc.replace_substring(texts, entity, character)
    if b"_" in markup and b"_x" in markup:
        texts = pa.array(
            [text and xlsx.unescape_text(text) for text in texts.to_pylist()],
            pa.string(),
        )
    return texts
