"""Builders for test input tables and files. All names, values and corrupt files are synthetic."""

import random
from datetime import datetime, timedelta
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

EXPANSION = "Expansion Demand"
REPLACEMENT = "Replacement Demand"
OPENINGS = "Job Openings"
TEXT_COLUMNS = ("noc", "description", "industry", "variable", "geographic_area")
START_TIME = datetime(2024, 3, 30)


def _string_fields(*names):
    return dict.fromkeys(names, pa.string())


def _sheet_schema(first_year):
    return {
        **_string_fields(*TEXT_COLUMNS),
        **{f"y{y}": pa.float64() for y in range(first_year, 2035)},
    }


SCHEMAS = {
    "demand_occupation": _sheet_schema(2025),
    "demand_industry": _sheet_schema(2025),
    "employment_occupation": _sheet_schema(2024),
    "employment_industry": _sheet_schema(2024),
    "noc_broad": _string_fields("broad_num", "broad"),
    "noc_teer": _string_fields("teer_num", "teer"),
    "industry_mapping": _string_fields("industry_name", "aggregate_industry"),
    "page_selections": {
        "selection_id": pa.int64(),
        **_string_fields("page", "geographic_area", "broad", "teer"),
    },
    "employment_revisions": {
        "revision_id": pa.int64(),
        **_string_fields("noc", "geographic_area"),
        "forecast_year": pa.int32(),
        "change_type": pa.string(),
        "employment": pa.float64(),
        "revised_at": pa.timestamp("us"),
        "received_at": pa.timestamp("us"),
    },
    "release_files": {
        "file_id": pa.int64(),
        "release_id": pa.int64(),
        "file_name": pa.string(),
        "received_at": pa.timestamp("us"),
        "content": pa.binary(),
    },
    "forecast_releases": {
        "release_id": pa.int64(),
        "forecast_id": pa.int64(),
        "published_at": pa.timestamp("us"),
    },
    "forecast_figures": {
        "release_id": pa.int64(),
        **_string_fields("noc", "description", "variable", "geographic_area"),
        "year": pa.int32(),
        "value": pa.float64(),
    },
}


def append_parquet_file(folder: Path, name: str, table: pa.Table) -> None:
    """Append a Parquet part file to a table to simulate an incremental load."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def append_rows(folder: Path, name: str, rows) -> None:
    fields = SCHEMAS[name]
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    append_parquet_file(folder, name, pa.Table.from_pylist(records, pa.schema(fields)))


def occupation_row(noc, area, values, variable="Employment", title=None):
    return (noc, title or f"Title {noc}", "All industries", variable, area, *values)


def hours(count: float) -> datetime:
    return START_TIME + timedelta(hours=count)


def build_workbook_from_xml(rows_xml: str, strings_xml: str = "") -> bytes:
    """Build a workbook whose first sheet is stored second, as happens when sheets are reordered."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_rels_xml(**targets):
        entries = "".join(
            f'<Relationship Id="{rel_id}" Type="{rel_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{entries}</Relationships>'

    parts = {
        "_rels/.rels": build_rels_xml(a=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {xmlns} xmlns:r="{rel_ns}"><sheets>'
        '<sheet name="Data" sheetId="7" r:id="b"/><sheet name="About" sheetId="1" r:id="a"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            a=("worksheet", "worksheets/sheet1.xml"),
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            c=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {xmlns}>{strings_xml}</sst>",
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_row_xml(row_number: int, cells) -> str:
    def build_cell_xml(letter, value):
        if isinstance(value, str):
            return f'<c r="{letter}{row_number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return (
            "" if value is None else f'<c r="{letter}{row_number}"><v>{value}</v></c>'
        )

    return f'<row r="{row_number}">{"".join(map(build_cell_xml, "ABCDEFGHIJKLMNOPQRST", cells))}</row>'


def build_workbook(header, rows) -> bytes:
    """Build a source workbook: a title, two skipped rows, the header in row 4, then the data."""
    xml_rows = (
        build_row_xml(row_number, cells)
        for row_number, cells in enumerate([header, *rows], 4)
    )
    return build_workbook_from_xml(build_row_xml(1, ["A title"]) + "".join(xml_rows))


RELEASE_AREAS = ("Whole", "North & Coast", "A", "B", "C", "D", "E", "F")


def build_release_workbook(
    name, base_year=2024, areas=RELEASE_AREAS, scale=1, without=None
) -> bytes:
    is_demand = name.startswith("demand")
    years = range(base_year + is_demand, base_year + 11)
    entries = (
        [
            ("#65100", "Cashiers", "All industries"),
            ("#10010", "Clerks", "All industries"),
        ]
        if "occupation" in name
        else [
            ("#T", "All occupations", "Mniing"),
            ("#T", "All occupations", "Unlisted trade"),
        ]
    )
    header = ["NOC", "Description", "Industry", "Variable", "Geographic Area", *years]
    rows = [
        (
            *entry,
            variable,
            area,
            *(scale * (entry_idx + area_idx + year - base_year) for year in years),
        )
        for entry_idx, entry in enumerate(entries, 1)
        for variable in (
            (EXPANSION, REPLACEMENT, OPENINGS) if is_demand else ("Employment",)
        )
        for area_idx, area in enumerate(areas)
    ]
    return build_workbook([None if cell == without else cell for cell in header], rows)


def build_valid_release(base_year=2024, scale=1) -> dict[str, bytes]:
    sheets = [name for name in SCHEMAS if name.endswith(("_occupation", "_industry"))]
    return {
        **{
            f"{name}.xlsx": build_release_workbook(name, base_year, scale=scale)
            for name in sheets
        },
        "noc_broad.csv": b"broad_num,broad\n6,Service\n6,Listed again\nNA,No code\n1,Office\n",
        "noc_teer.csv": b"teer,teer_num\r\nOpen entry,5\r\n",
        "industry_mapping.csv": b"industry_name,aggregate_industry\nMining,Goods\nMining,Land\n",
    }


def build_release_file_rows(
    release_id: int, files: dict[str, bytes], delivery: int = 0
) -> list[tuple]:
    """Build ``release_files`` rows.

    Later deliveries get smaller ids, so only the timestamp identifies them as more recent.
    """
    first_id = release_id * 1000 - delivery * 20
    return [
        (file_id, release_id, name, hours(delivery), content)
        for file_id, (name, content) in enumerate(files.items(), first_id)
    ]


def build_constant_release(
    release_id, base_year, employment, openings, areas=RELEASE_AREAS, noc="#65100"
):
    """Build a valid single-occupation release with constant values across areas and years."""
    return [
        (release_id, noc, "A title", variable, area, year, value)
        for variable, value, offset in (
            ("Employment", employment, 0),
            (OPENINGS, openings, 1),
        )
        for area in areas
        for year in range(base_year + offset, base_year + 11)
    ]


def write_edge_case_forecast(folder: Path) -> None:
    """Write small versions of all tables with nulls, duplicates, ties, zeros and similar keys."""
    rng = random.Random(7)
    choice = rng.choice
    areas = ["Orvandia"] * 5
    areas += ["Orv&ia", "Hill & Dale", "Hill and Dale", "Île/Nord", "", "NA", None]
    codes = [
        "#65100",
        "#65101",
        "#60010",
        "#15200",
        "#25200",
        "#X5",
        "#6",
        "65100",
        "",
        None,
    ]
    titles = ["Cashiers"] * 4 + [
        'Say "hi"\r\n<b> & _x0041_\x01',
        "￮ wide",
        "😀 smile",
        "",
        None,
    ]
    extra_industries = [
        f"{a * 4} {b * 4} works" for a in "abcdefghi" for b in "rstuvwxy"
    ]
    name_variants = [
        "Mining",
        "mining",
        "Mniign",
        "MINING",
        "Farm",
        "Café",
        "Caf😀",
        "ca",
        "",
        None,
    ]
    variables = [
        EXPANSION,
        REPLACEMENT,
        OPENINGS,
        OPENINGS,
        "job openings",
        "Deaths",
        None,
    ]

    def sample_values(count):
        value_pool = choice(
            [[0.0], [5.0], [1234.5, 0.5, 2.5], [0.0, 1.0, 8.25], [-3.0, -0.25, 2.0]]
        )
        null_rate = choice([0, 0, 0, 0, 0, 0, 0.1, 0.85, 1])
        return [
            None if rng.random() < null_rate else choice(value_pool)
            for _ in range(count)
        ]

    def write_parts(name, rows, add_duplicates=True):
        rows = (
            rows + rng.choices(rows, k=12) + [rows[0]] * (len(rows) // 2)
            if add_duplicates
            else rows
        )
        rng.shuffle(rows)
        for part in range(3):
            append_rows(folder, name, rows[part::3])

    for prefix, num_years, measures in (
        ("demand", 10, variables),
        ("employment", 11, ["Employment"]),
    ):
        main_measure, ones = measures[len(measures) // 2], [1.0] * num_years
        rows = [
            occupation_row("#65100", "Orvandia", ones, main_measure, title="Tellers")
        ]
        rows += [
            (
                choice(codes),
                choice(titles),
                "All",
                choice(measures),
                choice(areas),
                *sample_values(num_years),
            )
            for _ in range(100 + 50 * len(measures))
        ]
        write_parts(f"{prefix}_occupation", rows)
        rows = [("#T", None, "Farms", main_measure, "Orvandia", *ones)]
        rows += [
            ("#T", None, name, main_measure, "Orvandia", *sample_values(num_years))
            for name in extra_industries
        ]
        rows += [
            (
                "#T",
                None,
                choice(name_variants),
                choice(measures),
                choice(areas),
                *sample_values(num_years),
            )
            for _ in range(40 + 15 * len(measures))
        ]
        write_parts(f"{prefix}_industry", rows)

    broad_categories = [
        ("6", "Service"),
        ("1", "Office"),
        ("2", "Office"),
        ("9", "Unused"),
    ]
    append_rows(folder, "noc_broad", broad_categories)
    append_rows(
        folder, "noc_teer", [("5", "5 Open"), ("0", "0 Lead"), ("7", "7 Unused")]
    )
    mappings = [
        ("Mining", "Goods"),
        ("Mining", "Land"),
        ("Mining", None),
        ("Farms", "Land"),
    ]
    mappings += [("Firms", "Trade"), ("Cafe", None), ("abc", "Trade"), (None, "Trade")]
    mappings += [
        ("Nobody's line", "Idle"),
        *((name, name[0]) for name in extra_industries[5:]),
    ]
    write_parts("industry_mapping", mappings)

    pages = ["region", "occupation", "occupation", "industry", "about"]
    labels = (["Service", "Office", "service", None], ["5 Open", "0 Lead", None])
    selections = [
        (n, choice(pages), choice(areas), *map(choice, labels)) for n in range(120)
    ]
    write_parts("page_selections", selections, add_duplicates=False)

    change_types = ["set", "set", "set", "delete", "review", None]
    revisions = [(0, "#65100", "Orvandia", 2024, "set", 3.0, hours(0), hours(24))]
    revisions += [
        (
            revision_id,
            *map(
                choice,
                (
                    [*codes, "#99999"],
                    areas,
                    [2024, 2024, 2034, 2040, None],
                    change_types,
                ),
            ),
            choice([0.0, 7.5, -2.0, None]),
            choice([hours(0), hours(23.5), hours(24), hours(30), None]),
            hours(choice([24, 24.001, 48, 54, 900])),
        )
        for revision_id in range(1, 400)
    ]
    write_parts("employment_revisions", revisions)

    partial_release = dict(list(build_valid_release().items())[2:])
    files = build_release_file_rows(1, build_valid_release()) + build_release_file_rows(
        1, partial_release, delivery=1
    )
    files += build_release_file_rows(2, partial_release) + build_release_file_rows(
        3, {"notes.txt": b""}
    )
    write_parts("release_files", files, add_duplicates=False)

    publish_times = [None, *map(hours, range(9))]
    releases = [
        (release_id, choice([1, 1, 2]), choice(publish_times))
        for release_id in range(1, 17)
    ]
    write_parts("forecast_releases", releases, add_duplicates=False)
    figures = []
    for release_id in range(16):
        base_year = choice([2020, 2020, 2021, 2022, 2029, 2030])
        release_areas = (
            *RELEASE_AREAS[1:],
            choice(["Whole"] * 4 + ["New", "North and Coast"]),
        )
        for noc in ("#65100", None):
            figures += build_constant_release(
                release_id, base_year, 0, 0, release_areas, noc
            )
    figures += rng.sample(figures, 900)
    figures += [
        (*row[:3], choice(variables), *row[4:])
        for row in figures[::50]
        if row[3] == OPENINGS
    ]
    figures += [
        (*row[:4], *choice([(None, 1999), ("Ninth", None)]), 0)
        for row in figures[::200]
    ]
    values = [5.0] * 20 + [0.0, 0.0, 2.5, -1.25, None]
    write_parts(
        "forecast_figures",
        [(*row[:6], choice(values)) for row in figures if rng.random() > 0.05],
    )
