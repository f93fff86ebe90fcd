"""DuckDB SQL equivalents of the fact tables and results, for a forecast from 2024 to 2034."""

EMPLOYMENT_YEARS = range(2024, 2035)
DEMAND_YEARS = range(2025, 2035)

AREA = "replace(geographic_area, '&', 'and')"
ROW_TOTAL = " + ".join(f"y{year}" for year in DEMAND_YEARS)
DEMAND_VARIABLES = "('Expansion Demand', 'Replacement Demand', 'Job Openings')"
DEMAND_COMPONENTS = (
    "(VALUES ('Expansion Demand'), ('Replacement Demand')) AS parts(component)"
)
FINITE_SUM = "coalesce(sum(value) FILTER (isfinite(value)), 0)"
CODE_LABEL_JOINS = """LEFT JOIN noc_broad ON broad_num = substr(noc, 2, 1)
    LEFT JOIN noc_teer ON teer_num = substr(noc, 3, 1)"""


def strict_sum(value: str, where: str = "true") -> str:
    return f"""CASE WHEN bool_and(({value}) IS NOT NULL) FILTER ({where})
        THEN sum({value}) FILTER ({where}) END"""


def ten_year_growth(start: str, end: str) -> str:
    return f"""CASE WHEN {start} IS NULL OR {end} IS NULL THEN NULL
        WHEN {start} = 0 AND {end} > 0 THEN 'Infinity'::DOUBLE
        WHEN {start} = 0 OR {end} / {start} < 0 THEN 'NaN'::DOUBLE
        ELSE pow({end} / {start}, 0.1::DOUBLE) - 1 END"""


def cells_of(sheet: str) -> str:
    """Return SQL that unpivots a sheet's year columns, adding ``area``, ``year`` and ``value``."""
    years = DEMAND_YEARS if sheet.startswith("demand") else EMPLOYMENT_YEARS
    return f"""(SELECT noc, description, industry, variable, geographic_area, {AREA} AS area,
        unnest({list(years)}) AS year, unnest([{", ".join(f"y{year}" for year in years)}]) AS value
        FROM {sheet})"""


def within_two_edits(left: str, right: str) -> str:
    """Return SQL that fuzzy-joins two single-column queries within an edit distance of 2.

    Matching pairs ``a``, ``b`` are found by trying every edit at each mismatch. DuckDB's
    ``levenshtein`` counts bytes and treats a transposition as two edits, so it is only used as a
    prefilter, on a copy with one byte per code point.
    """
    ascii_select = "SELECT DISTINCT name, regexp_replace(name, '[^ -~]', '?', 'g')"
    return f"""(WITH RECURSIVE walk(a, b, i, j, cost) AS (
            SELECT a, b, 1, 1, 0
            FROM ({ascii_select} FROM ({left}) t(name)) l(a, a_bytes),
                ({ascii_select} FROM ({right}) t(name)) r(b, b_bytes)
            WHERE if(abs(length(a) - length(b)) <= 2, levenshtein(a_bytes, b_bytes) <= 4, false)
            UNION
            SELECT a, b, i + di, j + dj, cost + price
            FROM walk, (VALUES (1, 1, 0), (1, 1, 1), (1, 0, 1), (0, 1, 1), (2, 2, 1))
                AS moves(di, dj, price)
            WHERE cost + price <= 2 AND i + di <= length(a) + 1 AND j + dj <= length(b) + 1
              AND (substr(a, i, 1) = substr(b, j, 1)) = (price = 0)
              AND (di < 2 OR substr(a, i, 2) = substr(b, j + 1, 1) || substr(b, j, 1)))
        SELECT a, b, min(cost) AS distance FROM walk
        WHERE i > length(a) AND j > length(b) GROUP BY a, b)"""


def _industry_matches_sql(sheet: str) -> str:
    pairs = within_two_edits(
        f"SELECT industry FROM {sheet}", "SELECT industry_name FROM industry_mapping"
    )
    return f"""(SELECT DISTINCT a AS source_industry, b AS industry, aggregate_industry
        FROM {pairs} JOIN industry_mapping ON industry_name = b)"""


def _position(order_by: str) -> str:
    return (
        f"(row_number() OVER (PARTITION BY area ORDER BY {order_by}))::INT AS position"
    )


DEMAND_MATCHES = _industry_matches_sql("demand_industry")
EMPLOYMENT_MATCHES = _industry_matches_sql("employment_industry")

_TOTALS = f"""{strict_sum(ROW_TOTAL, "variable = 'Expansion Demand'")} AS expansion,
    {strict_sum(ROW_TOTAL, "variable = 'Replacement Demand'")} AS replacement,
    {strict_sum(ROW_TOTAL, "variable = 'Job Openings'")} AS job_openings"""
COMPONENT_VALUE = "if(component = 'Expansion Demand', expansion, replacement)"
_COMPONENT_COLOUR = "if(component = 'Expansion Demand', '#8abbe8', '#2a2d64') AS colour"
_RATE = "nullif(value, 'NaN'::DOUBLE)"
_OFFICIAL_INDUSTRIES = """(SELECT DISTINCT industry_name AS industry, aggregate_industry
    FROM industry_mapping WHERE industry_name IS NOT NULL)"""

OCCUPATION_DEMAND = f"""(SELECT noc, description, {AREA} AS area, {_TOTALS}
    FROM demand_occupation WHERE variable IN {DEMAND_VARIABLES} GROUP BY ALL)"""
OCCUPATION_END_POINTS = f"""(SELECT noc, description, {AREA} AS area,
    {strict_sum("y2024")} AS first, {strict_sum("y2034")} AS last
    FROM employment_occupation GROUP BY ALL)"""
OCCUPATION_EMPLOYMENT = (
    f"(SELECT *, {AREA} AS area FROM employment_occupation {CODE_LABEL_JOINS})"
)
INDUSTRY_DEMAND = f"""(SELECT * FROM (
        SELECT industry AS source_industry, {AREA} AS area, {_TOTALS}
        FROM demand_industry WHERE variable IN {DEMAND_VARIABLES} GROUP BY ALL)
    LEFT JOIN {DEMAND_MATCHES} USING (source_industry))"""
INDUSTRY_EMPLOYMENT = f"""(SELECT * FROM (
        SELECT * RENAME (industry AS source_industry), {AREA} AS area FROM employment_industry)
    LEFT JOIN {EMPLOYMENT_MATCHES} USING (source_industry))"""

DEMAND_OCCUPATION_FACT = f"""
SELECT noc, description, area, broad, teer, component, {COMPONENT_VALUE} AS value, job_openings
FROM (SELECT * FROM {OCCUPATION_DEMAND} {CODE_LABEL_JOINS.replace("LEFT", "FULL")}), {DEMAND_COMPONENTS}"""

DEMAND_INDUSTRY_FACT = f"""
WITH fact AS {INDUSTRY_DEMAND}
SELECT source_industry, industry, aggregate_industry, area, component,
    {COMPONENT_VALUE} AS value, job_openings
FROM (SELECT *, unnest(['Expansion Demand', 'Replacement Demand']) AS component
    FROM (FROM fact UNION ALL BY NAME FROM {_OFFICIAL_INDUSTRIES} ANTI JOIN fact USING (industry)))"""

EMPLOYMENT_OCCUPATION_FACT = f"""
SELECT noc, description, area, broad, teer, year, value
FROM {cells_of("employment_occupation")} {CODE_LABEL_JOINS.replace("LEFT", "FULL")}"""

EMPLOYMENT_INDUSTRY_FACT = f"""
WITH fact AS (
    SELECT c.industry AS source_industry, m.industry, aggregate_industry, area, year, value
    FROM {cells_of("employment_industry")} c
    LEFT JOIN {EMPLOYMENT_MATCHES} m ON m.source_industry = c.industry)
FROM fact UNION ALL BY NAME FROM {_OFFICIAL_INDUSTRIES} ANTI JOIN fact USING (industry)"""


def _grouped_openings(
    fact: str, group_keys: str, select_columns: str, order_by: str
) -> str:
    return f"""
SELECT area, {select_columns} component, {COMPONENT_VALUE} AS value, job_openings, {_COMPONENT_COLOUR},
    {_position(order_by.format("job_openings") + ", component")}
FROM (SELECT area, {group_keys} coalesce(sum(expansion), 0) AS expansion,
        coalesce(sum(replacement), 0) AS replacement, sum(job_openings) AS job_openings
    FROM {fact} GROUP BY ALL), {DEMAND_COMPONENTS}
WHERE job_openings > 0"""


def _grouped_employment(
    fact: str, group_keys: str, select_columns: str, order_by: str
) -> str:
    return f"""
SELECT area, {select_columns} value, '#8abbe8' AS colour, {_position(order_by.format("value"))}
FROM (SELECT area, {group_keys} coalesce(sum(y2024), 0) AS value FROM {fact} GROUP BY ALL)"""


def _grouped_growth(
    fact: str, group_keys: str, select_columns: str, order_by: str
) -> str:
    rate = ten_year_growth("coalesce(sum(y2024), 0)", "coalesce(sum(y2034), 0)")
    return f"""
SELECT area, {select_columns} value, '#8abbe8' AS colour, {_position(order_by.format(_RATE))}
FROM (SELECT area, {group_keys} {rate} AS value FROM {fact} GROUP BY ALL)"""


_LABELLED_DEMAND = f"{OCCUPATION_DEMAND} {CODE_LABEL_JOINS}"
_TWO_DIGIT_LABEL = "coalesce(broad, 'NA') || ': ' || coalesce(teer, 'NA') AS two_digit,"
_BROAD = ("broad,", "broad,", "{}, broad")
_TEER = ("teer,", "teer,", "{}, teer")
_TWO_DIGIT = ("broad, teer,", _TWO_DIGIT_LABEL, "teer DESC, {}, broad")
_SECTOR = ("aggregate_industry,", "aggregate_industry,", "{}, aggregate_industry")

OPENINGS_BY_REGION = _grouped_openings(OCCUPATION_DEMAND, "", "", "{}")
OPENINGS_BY_BROAD = _grouped_openings(_LABELLED_DEMAND, *_BROAD)
OPENINGS_BY_TEER = _grouped_openings(_LABELLED_DEMAND, *_TEER)
OPENINGS_BY_TWO_DIGIT = _grouped_openings(_LABELLED_DEMAND, *_TWO_DIGIT)
OPENINGS_BY_SECTOR = _grouped_openings(INDUSTRY_DEMAND, *_SECTOR)

EMPLOYMENT_BY_BROAD = _grouped_employment(OCCUPATION_EMPLOYMENT, *_BROAD)
EMPLOYMENT_BY_TEER = _grouped_employment(OCCUPATION_EMPLOYMENT, *_TEER)
EMPLOYMENT_BY_TWO_DIGIT = _grouped_employment(
    OCCUPATION_EMPLOYMENT,
    _TWO_DIGIT[0],
    f"{_TWO_DIGIT_LABEL} 2024 AS year,",
    _TWO_DIGIT[2],
)
EMPLOYMENT_BY_SECTOR = _grouped_employment(INDUSTRY_EMPLOYMENT, *_SECTOR)

GROWTH_BY_BROAD = _grouped_growth(OCCUPATION_EMPLOYMENT, *_BROAD)
GROWTH_BY_TEER = _grouped_growth(OCCUPATION_EMPLOYMENT, *_TEER)
GROWTH_BY_TWO_DIGIT = _grouped_growth(OCCUPATION_EMPLOYMENT, *_TWO_DIGIT)
GROWTH_BY_SECTOR = _grouped_growth(INDUSTRY_EMPLOYMENT, *_SECTOR)

EMPLOYMENT_SHARE = f"""
WITH areas AS (
    SELECT {AREA} AS area, {strict_sum("y2024")} AS own FROM employment_occupation GROUP BY ALL)
SELECT area, 1 AS position, 'Employment: ' || coalesce(area, 'NA') AS label, own AS value,
    '#8abbe8' AS colour
FROM areas
UNION ALL
SELECT area, 2, 'Employment: All other regions',
    (SELECT if(count(own) = count(*), max(own), NULL) FROM areas) - own, '#2a2d64'
FROM areas"""

OPENINGS_BY_OCCUPATION = f"""
SELECT area, noc, description, component, broad, teer, {COMPONENT_VALUE} AS value, job_openings,
    {_COMPONENT_COLOUR}, {_position("broad, teer, job_openings, description, noc, component")}
FROM {_LABELLED_DEMAND}, {DEMAND_COMPONENTS}
WHERE job_openings > 0"""

EMPLOYMENT_BY_OCCUPATION = f"""
SELECT area, {_position("broad, teer, y2024, description, noc")}, noc, description, broad, teer,
    2024 AS year, y2024 AS value, '#8abbe8' AS colour
FROM {OCCUPATION_EMPLOYMENT}
WHERE y2024 > 0"""

GROWTH_BY_OCCUPATION = f"""
SELECT area, noc, description, broad, teer, value, '#8abbe8' AS colour,
    {_position(f"broad, teer, {_RATE}, description, noc")}
FROM (SELECT *, {ten_year_growth("first", "last")} AS value FROM {OCCUPATION_END_POINTS})
{CODE_LABEL_JOINS}"""

TOP_INDUSTRY_OPENINGS = f"""
SELECT area, {_position("job_openings, industry, aggregate_industry, source_industry, component")},
    source_industry, industry, aggregate_industry, component, {COMPONENT_VALUE} AS value,
    job_openings, {_COMPONENT_COLOUR}
FROM (SELECT * FROM {INDUSTRY_DEMAND} WHERE job_openings > 0
    QUALIFY rank() OVER (PARTITION BY area ORDER BY job_openings DESC) <= 50), {DEMAND_COMPONENTS}"""

TOP_INDUSTRY_EMPLOYMENT = f"""
SELECT area, {_position("y2024, industry, aggregate_industry, source_industry")},
    source_industry, industry, aggregate_industry, 2024 AS year, y2024 AS value, '#8abbe8' AS colour
FROM (SELECT * FROM {INDUSTRY_EMPLOYMENT}
    QUALIFY rank() OVER (PARTITION BY area ORDER BY y2024 DESC) <= 50)"""

TOP_INDUSTRY_GROWTH = f"""
WITH rates AS (
    SELECT industry AS source_industry, {AREA} AS area,
        {ten_year_growth(strict_sum("y2024"), strict_sum("y2034"))} AS value
    FROM employment_industry GROUP BY ALL),
names AS (SELECT DISTINCT source_industry, industry FROM {EMPLOYMENT_MATCHES})
SELECT area, source_industry, industry, value, '#8abbe8' AS colour,
    {_position(f"{_RATE}, industry, source_industry")}
FROM (SELECT * FROM rates LEFT JOIN names USING (source_industry)
    QUALIFY rank() OVER (PARTITION BY area ORDER BY {_RATE} DESC) <= 50)"""

# Each result's query, output table name, workbook tab and category column, by link group.
_RESULTS = {
    "region1": {
        "openings_by_region": (
            OPENINGS_BY_REGION,
            "jo_pie",
            "job_openings_pie",
            "NULL::VARCHAR",
        ),
        "employment_share": (EMPLOYMENT_SHARE, "emp_pie", "employment_pie", "label"),
        "openings_by_broad": (
            OPENINGS_BY_BROAD,
            "jo_broad",
            "job_openings_broad",
            "broad",
        ),
        "employment_by_broad": (
            EMPLOYMENT_BY_BROAD,
            "emp_broad",
            "employment_broad",
            "broad",
        ),
        "growth_by_broad": (GROWTH_BY_BROAD, "cagr_broad", "cagr_broad", "broad"),
        "openings_by_teer": (OPENINGS_BY_TEER, "jo_teer", "job_openings_teer", "teer"),
        "employment_by_teer": (
            EMPLOYMENT_BY_TEER,
            "emp_teer",
            "employment_teer",
            "teer",
        ),
        "growth_by_teer": (GROWTH_BY_TEER, "cagr_teer", "cagr_teer", "teer"),
        "openings_by_two_digit": (
            OPENINGS_BY_TWO_DIGIT,
            "jo_two",
            "job_openings_two_digit",
            "two_digit",
        ),
        "employment_by_two_digit": (
            EMPLOYMENT_BY_TWO_DIGIT,
            "emp_two",
            "employment_two_digit",
            "two_digit",
        ),
        "growth_by_two_digit": (
            GROWTH_BY_TWO_DIGIT,
            "cagr_two",
            "cagr_two_digit",
            "two_digit",
        ),
    },
    "drilldown": {
        "openings_by_occupation": (
            OPENINGS_BY_OCCUPATION,
            "jo_occ",
            "job_openings_all",
            "description",
        ),
        "employment_by_occupation": (
            EMPLOYMENT_BY_OCCUPATION,
            "emp_occ",
            "employment_all",
            "description",
        ),
        "growth_by_occupation": (
            GROWTH_BY_OCCUPATION,
            "cagr_occ",
            "cagr_all",
            "description",
        ),
    },
    "region_jo_ind": {
        "openings_by_sector": (
            OPENINGS_BY_SECTOR,
            "jo_ind_agg",
            "job_openings_aggregate_industry",
            "aggregate_industry",
        ),
        "employment_by_sector": (
            EMPLOYMENT_BY_SECTOR,
            "emp_agg_ind",
            "employment_aggregate_industry",
            "aggregate_industry",
        ),
        "growth_by_sector": (
            GROWTH_BY_SECTOR,
            "cagr_agg_ind",
            "cagr_aggregate_industry",
            "aggregate_industry",
        ),
        "top_industry_openings": (
            TOP_INDUSTRY_OPENINGS,
            "jo_ind",
            "job_openings_industry",
            "industry",
        ),
        "top_industry_employment": (
            TOP_INDUSTRY_EMPLOYMENT,
            "emp_ind",
            "employment_industry",
            "industry",
        ),
        "top_industry_growth": (
            TOP_INDUSTRY_GROWTH,
            "cagr_ind",
            "cagr_industry",
            "industry",
        ),
    },
}


def union_results_sql(*groups: str, reading: str = "") -> str:
    """Return SQL that unions the given link groups' results, adding ``dataset`` and ``category``.

    Only results whose query contains the substring ``reading`` are included.
    """
    selects = (
        f"""SELECT '{name}' AS dataset, '{group}' AS link_group, {category} AS category, *
        FROM ({query})"""
        for group in groups
        for name, (query, _, _, category) in _RESULTS[group].items()
        if reading in query
    )
    return f"({' UNION ALL BY NAME '.join(selects)})"


def _result_metadata_sql() -> str:
    entries = [
        (name, table, tab, group, "area,broad,teer" if group == "drilldown" else "area")
        for group, results in _RESULTS.items()
        for name, (_, table, tab, _) in results.items()
    ]
    rows = ", ".join(str((*entry, number)) for number, entry in enumerate(entries, 1))
    return f"(VALUES {rows}) AS listed(dataset, table_name, sheet, link_group, link_key, number)"


ALL_RESULTS = union_results_sql(*_RESULTS)
RESULT_METADATA = _result_metadata_sql()

SAVED_RESULT_TOTALS = f"""
SELECT dataset, area, link_group, link_key, count(*) AS row_count, {FINITE_SUM} AS value_sum
FROM {ALL_RESULTS} JOIN {RESULT_METADATA} USING (dataset, link_group)
GROUP BY ALL"""

RESULT_CATALOG = f"""
SELECT table_name, link_group, link_key, count(position) AS row_count,
    if(link_group = 'drilldown',
        count(DISTINCT (area, broad, teer)) FILTER (area || broad || teer IS NOT NULL),
        count(DISTINCT area)) AS key_count,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_count
FROM {RESULT_METADATA} LEFT JOIN {ALL_RESULTS} USING (dataset, link_group)
GROUP BY table_name, link_group, link_key"""

AREA_WORKBOOK_TOTALS = f"""
WITH results AS MATERIALIZED {ALL_RESULTS}
SELECT area, sheet, number AS sheet_number, count(position) AS row_count, {FINITE_SUM} AS value_sum
FROM (SELECT * FROM (SELECT DISTINCT area FROM results WHERE area IS NOT NULL), {RESULT_METADATA})
LEFT JOIN results USING (dataset, area)
GROUP BY ALL"""
