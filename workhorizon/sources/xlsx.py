"""Low-level ZIP and XML handling for one XLSX file. Runs in tasks; Spark interprets the values."""

import math
import posixpath
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import IO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from xml.sax.saxutils import quoteattr
from zipfile import ZipFile

# Limits and namespaces of the Office Open XML format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
MAX_CELL_UNITS = 32_767
MAX_TAB_NAME_LENGTH = 31
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"

TAB_START = (
    f'<worksheet xmlns="{SPREADSHEET_NS}" xml:space="preserve"><sheetData>'.encode()
)
TAB_END = b"</sheetData></worksheet>"

# (row number, text values, numeric values), with both lists indexed by column.
Row = tuple[int, list[str | None], list[float | None]]


class UnreadableWorkbookError(Exception):
    """Raised when the file itself is unreadable, as opposed to a downstream processing failure."""


@contextmanager
def blaming_the_file() -> Iterator[None]:
    try:
        yield
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt input can raise many exception types from the ZIP, deflate and XML layers.
        message = (
            f"not a readable workbook ({type(error).__name__}: {ascii(str(error))})"
        )
        raise UnreadableWorkbookError(message) from error


class SharedStrings:
    """A workbook's shared string table, packed into one buffer to minimize memory overhead."""

    def __init__(self, elements: Iterable[Element]):
        self._letters = bytearray()
        self._edges = array("Q", [0])
        for element in elements:
            self._letters += _text(element).encode()
            self._edges.append(len(self._letters))

    def __getitem__(self, index: int) -> str:
        if not 0 <= index < len(self._edges) - 1:
            raise IndexError(f"there is no shared string {index}")
        return self._letters[self._edges[index] : self._edges[index + 1]].decode()


def column_letters(index: int) -> str:
    """Convert a zero-based column index to its letters: A, B, ..., Z, AA."""
    quotient, remainder = divmod(index, 26)
    return (column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def read_tab_names(workbook: IO[bytes]) -> list[str]:
    return [name for name, _ in _locate_workbook_parts(ZipFile(workbook))[0]]


def open_tabs(workbook: IO[bytes]) -> Iterator[tuple[str, IO[bytes]]]:
    """Yield the name and XML stream of each sheet, in workbook order."""
    archive = ZipFile(workbook)
    return (
        (name, archive.open(part)) for name, part in _locate_workbook_parts(archive)[0]
    )


def open_tab(workbook: IO[bytes], index: int) -> tuple[IO[bytes], SharedStrings]:
    """Return a sheet's XML stream and the shared string table, for use with :func:`parse_rows`."""
    archive = ZipFile(workbook)
    tabs, strings_path = _locate_workbook_parts(archive)
    strings = SharedStrings(
        _iter_children(archive.open(strings_path), "*") if strings_path else ()
    )
    return archive.open(tabs[index][1]), strings


def _locate_workbook_parts(
    archive: ZipFile,
) -> tuple[list[tuple[str, str]], str | None]:
    """Return each sheet's name and part path, and the path of the shared strings part, if any."""
    workbook_path = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_path)
    tabs = []
    for tab in fromstring(archive.read(workbook_path)).findall("{*}sheets/{*}sheet"):
        (rel_id,) = (value for name, value in tab.items() if name.endswith("}id"))
        tabs.append((tab.get("name"), relationships[rel_id][1]))
    if not tabs:
        raise ValueError("the workbook has no sheet")
    return tabs, dict(relationships.values()).get("sharedStrings")


def _iter_children(part: IO[bytes], path: str) -> Iterator[Element]:
    """Stream the children of the element at ``path``, removing them from the tree once parsed."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    while chunk := part.read(1 << 14):
        parser.feed(chunk)
        if (parent := document.find(path)) is not None:
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from document.findall(f"{path}/*")


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each of a part's relationships, keyed by ID."""
    folder, name = posixpath.split(part)
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in fromstring(
            archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def parse_rows(
    part: IO[bytes], strings: SharedStrings, error_number: float | None = None
) -> Iterator[Row]:
    """Yield a sheet's rows. Error cells have their code as text and ``error_number`` as number."""
    row_number, column_indices = 0, {}
    for row in _iter_children(part, "*/{*}sheetData"):
        if not row.tag.endswith("}row"):
            continue
        row_number = int(row.get("r", row_number + 1))
        value_tag = row.tag[:-3] + "v"
        texts, numbers = [], []
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            if letters:
                if letters not in column_indices:
                    column_indices[letters] = _column_index(letters)
                if padding := column_indices[letters] - len(texts):
                    texts += [None] * padding
                    numbers += [None] * padding
            cell_type = cell.get("t", "n")
            raw = cell.findtext(value_tag)
            text = None
            number = None
            if cell_type == "inlineStr":
                text = "".join(
                    _text(child) for child in cell if child.tag.endswith("}is")
                )
            elif raw and cell_type == "n":
                number = parsed if math.isfinite(parsed := float(raw)) else None
            elif raw and cell_type == "b":
                text = "FALSE" if raw == "0" else "TRUE"
            elif raw and cell_type == "e":
                text, number = raw, error_number
            elif raw:
                text = strings[int(raw)] if cell_type == "s" else unescape_text(raw)
            texts.append(text)
            numbers.append(number)
        row.clear()
        yield row_number, texts, numbers


def _column_index(letters: str) -> int:
    number = sum(
        (int(letter, 36) - 9) * 26**power for power, letter in enumerate(letters[::-1])
    )
    if number > MAX_COLUMNS:
        raise ValueError(f"a sheet has no column {letters}")
    return number - 1


def _text(element: Element) -> str:
    """Extract the text of a plain or rich text string, excluding phonetic runs."""
    fragments = [
        node.text or ""
        for child in element
        for node in (child if child.tag.endswith("}r") else (child,))
        if node.tag.endswith("}t")
    ]
    return unescape_text("".join(fragments))


def unescape_text(text: str) -> str:
    if "_x" not in text:
        return text
    # Escapes are UTF-16 code units, so combine surrogate pairs and replace lone surrogates.
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def build_package_parts(tabs: Sequence[str]) -> tuple[dict[str, str], list[str]]:
    """Return a workbook's metadata parts keyed by path, and the part paths for the given sheets."""
    sheet_parts = [
        f"worksheets/sheet{number}.xml" for number in range(1, len(tabs) + 1)
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
        for number, name in enumerate(tabs, 1)
    )
    workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    metadata_parts = {
        "[Content_Types].xml": _render_content_types(sheet_parts),
        "_rels/.rels": _render_relationships("officeDocument", ["xl/workbook.xml"]),
        "xl/_rels/workbook.xml.rels": _render_relationships("worksheet", sheet_parts),
        "xl/workbook.xml": workbook_xml,
    }
    return metadata_parts, [f"xl/{part}" for part in sheet_parts]


def _render_relationships(kind: str, targets: Sequence[str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="rId{number}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for number, target in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{PACKAGE_NS}/relationships">{relationships_xml}</Relationships>'


def _render_content_types(sheet_parts: Sequence[str]) -> str:
    part_types = {
        "workbook.xml": "sheet.main",
        **dict.fromkeys(sheet_parts, "worksheet"),
    }
    overrides = "".join(
        f'<Override PartName="/xl/{part}" '
        f'ContentType="{MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"/>'
        for part, part_type in part_types.items()
    )
    return (
        f'<Types xmlns="{PACKAGE_NS}/content-types">'
        f'<Default Extension="rels" ContentType="{MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
        f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
    )
