"""Brute-force reference implementations for logic with no SQL version.

These are plain Python and share no code with the library.
"""

import csv
import re
from io import BytesIO, StringIO
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from tests.builders import TEXT_COLUMNS

LOOKUP_COLUMNS = {
    "noc_broad.csv": ("broad_num", "broad"),
    "noc_teer.csv": ("teer_num", "teer"),
    "industry_mapping.csv": ("industry_name", "aggregate_industry"),
}


def edit_distance(a: str, b: str) -> int:
    cost = [[i + j for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            substitution = cost[i - 1][j - 1] + (a[i - 1] != b[j - 1])
            cost[i][j] = min(substitution, cost[i - 1][j] + 1, cost[i][j - 1] + 1)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                cost[i][j] = min(cost[i][j], cost[i - 2][j - 2] + 1)
    return cost[-1][-1]


def similar_pairs(left, right) -> dict[tuple[str, str], float]:
    def extract_trigrams(name):
        normalized = name.lower().replace("&", "and")
        return {normalized[start : start + 3] for start in range(len(normalized) - 2)}

    trigrams = {name: extract_trigrams(name) for name in {*left, *right}}
    scores = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a in left
        for b in right
        if trigrams[a] and trigrams[b]
    )
    return {(a, b): score for a, b, score in scores if score >= 0.7}


def read_release_files(folder: str) -> list[dict]:
    """Return the release files in arrival order."""
    files = pq.read_table(f"{folder}/release_files.parquet").to_pylist()
    return sorted(files, key=lambda file: (file["received_at"], file["file_id"]))


def read_worksheets(
    content: bytes,
) -> dict[str, dict[int, dict[str, str | float]]] | None:
    """Return each worksheet's cells by row number and column letter, or None if not a zip file."""
    try:
        archive = ZipFile(BytesIO(content))
    except BadZipFile:
        return None

    def find_elements(part, tag):
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            t.data for elem in node.getElementsByTagName(tag) for t in elem.childNodes
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw = get_text(cell, "v")
        if cell_type == "inlineStr":
            return get_text(cell, "t")
        return (
            shared_strings[int(raw)]
            if cell_type == "s"
            else raw if cell_type else float(raw)
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    part_paths = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    return {
        sheet.getAttribute("name"): {
            int(row.getAttribute("r")): {
                c.getAttribute("r")[0]: parse_cell(c) for c in row.childNodes
            }
            for row in find_elements(part_paths[sheet.getAttribute("r:id")], "row")
        }
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }


def shown(cell) -> str | None:
    return f"{cell:g}" if isinstance(cell, float) else (cell or "").strip(" \t") or None


def read_sheet(content: bytes) -> tuple[set, list, list] | None:
    """Return the first sheet's text columns, years, and (row number, texts, values) per row."""
    sheets = read_worksheets(content)
    if sheets is None:
        return None
    grid, columns = next(iter(sheets.values())), {}
    for letter, cell in grid.get(4, {}).items():
        header = shown(cell) or ""
        is_year = re.fullmatch("2[0-9]{3}", header)
        columns.setdefault(
            int(header) if is_year else re.sub("[^a-z]", "", header.lower()), letter
        )
    years = sorted(name for name in columns if isinstance(name, int))
    column_letters = {name: columns.get(name.replace("_", "")) for name in TEXT_COLUMNS}
    rows = [
        (
            row_number,
            [shown(cells.get(letter)) for letter in column_letters.values()],
            [
                v if isinstance(v := cells.get(columns[year]), float) else None
                for year in years
            ],
        )
        for row_number, cells in grid.items()
        if row_number > 4 and any(map(shown, cells.values()))
    ]
    return {name for name, letter in column_letters.items() if letter}, years, rows


def read_lookup(name: str, content: bytes) -> list[tuple] | None:
    """Return a lookup CSV's (code, label) pairs, or None if a required column is missing."""
    reader = csv.DictReader(StringIO(content.decode("utf-8-sig"), newline=""))
    if not set(LOOKUP_COLUMNS[name]) <= set(reader.fieldnames or ()):
        return None
    pairs = (
        [shown(record[column]) for column in LOOKUP_COLUMNS[name]] for record in reader
    )
    return [tuple(None if field == "NA" else field for field in pair) for pair in pairs]
