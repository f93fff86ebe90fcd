"""DuckDB SQL equivalents of the data quality checks."""

from workhorizon.plans.analysis.sql import OCCUPATION_JOIN_CONDITION
from workhorizon.plans.dashboard.sql import OCCUPATIONS_WITH_OPENINGS
from workhorizon.plans.forecast.sql import (
    AREA,
    EMPLOYMENT_MATCHES,
    OCCUPATION_EMPLOYMENT,
    cells_of,
    strict_sum,
)

BLANK_CELL_LOSSES = f"""
SELECT area, variable, count(*) AS series_count, count(*) - count(whole) AS void_count,
    coalesce(sum(whole), 0) AS strict_total, coalesce(sum(known), 0) AS lenient_total,
    lenient_total - strict_total AS lost
FROM (SELECT noc, description, area, variable, {strict_sum("value")} AS whole, sum(value) AS known
    FROM {cells_of("demand_occupation")} GROUP BY ALL)
GROUP BY area, variable"""


def _duplicate_series_sql(sheet: str) -> str:
    title, code = (
        ("description", "noc")
        if "occupation" in sheet
        else ("industry", "NULL::VARCHAR")
    )
    return f"""
SELECT '{sheet}' AS table_name, {title} AS title, substr({code}, 2, 2) AS digits, {AREA} AS area,
    variable, count(*) AS row_count,
    CASE WHEN count(DISTINCT [{code}]) > 1 THEN 'shared_title'
        WHEN count(DISTINCT figures) > 1 THEN 'restated' ELSE 'copy' END AS kind
FROM (SELECT *, list_value(*COLUMNS('^y2')) AS figures FROM {sheet})
GROUP BY ALL
HAVING count(*) > 1"""


DUPLICATE_SERIES = " UNION ALL ".join(
    _duplicate_series_sql(f"{measure}_{dimension}")
    for measure in ("demand", "employment")
    for dimension in ("occupation", "industry")
)

INDUSTRY_MATCH_AUDIT = f"""
SELECT {AREA} AS area, coalesce(sum(y2024), 0) AS sheet_employment,
    coalesce(sum(y2024) FILTER (matches IS NULL), 0) AS unmatched_employment,
    coalesce(sum(y2024 * (matches - 1)), 0) AS extra_employment,
    count(DISTINCT industry) FILTER (matches IS NULL) AS unmatched_names,
    count(DISTINCT industry) FILTER (matches > 1) AS ambiguous_names
FROM employment_industry
LEFT JOIN (SELECT source_industry, count(*) AS matches FROM {EMPLOYMENT_MATCHES} GROUP BY ALL)
    ON source_industry = industry
GROUP BY ALL"""

HIDDEN_DRILLDOWN_CELLS = f"""
SELECT area, broad, teer,
    if(area || broad || teer IS NULL, 'unclassified', 'no_openings') AS reason,
    count(*) AS row_count, sum(y2024) AS employment
FROM {OCCUPATION_EMPLOYMENT} ANTI JOIN {OCCUPATIONS_WITH_OPENINGS} USING (area, broad, teer)
WHERE y2024 > 0
GROUP BY ALL"""

TOTAL_AREA_GAPS = f"""
SELECT noc, description, year, sum(value) FILTER (geographic_area = 'Orvandia') AS stated,
    sum(value) FILTER (geographic_area <> 'Orvandia') AS local_sum,
    coalesce(stated, 0) - coalesce(local_sum, 0) AS gap
FROM {cells_of("employment_occupation")}
GROUP BY noc, description, year
HAVING abs(gap) > 0.5"""

OPENINGS_IDENTITY_GAPS = f"""
SELECT *, job_openings - expansion - replacement AS gap
FROM (SELECT noc, description, area, year,
        {strict_sum("value", "variable = 'Expansion Demand'")} AS expansion,
        {strict_sum("value", "variable = 'Replacement Demand'")} AS replacement,
        {strict_sum("value", "variable = 'Job Openings'")} AS job_openings
    FROM {cells_of("demand_occupation")} GROUP BY ALL)
WHERE abs(gap) > 0.5"""

EXPANSION_EMPLOYMENT_GAPS = f"""
SELECT a.*, employment_change, expansion - employment_change AS gap
FROM (SELECT noc, description, area, year, {strict_sum("value")} AS expansion
    FROM {cells_of("demand_occupation")} WHERE variable = 'Expansion Demand' GROUP BY ALL) a
JOIN (SELECT *, workers - lag(workers) OVER (PARTITION BY noc, description, area ORDER BY year)
        AS employment_change
    FROM (SELECT noc, description, area, year, {strict_sum("value")} AS workers
        FROM {cells_of("employment_occupation")} GROUP BY ALL)) b
    ON {OCCUPATION_JOIN_CONDITION} AND a.year = b.year
WHERE abs(gap) > 0.5"""

OCCUPATION_INDUSTRY_GAPS = f"""
SELECT coalesce(a.area, b.area) AS area, coalesce(a.year, b.year) AS year, by_occupation,
    by_industry, by_industry - by_occupation AS gap, gap / nullif(by_occupation, 0) AS relative_gap
FROM (SELECT area, year, coalesce(sum(value), 0) AS by_occupation
    FROM {cells_of("employment_occupation")} GROUP BY ALL) a
FULL JOIN (SELECT area, year, coalesce(sum(value), 0) AS by_industry
    FROM {cells_of("employment_industry")} GROUP BY ALL) b
    ON a.area IS NOT DISTINCT FROM b.area AND a.year = b.year"""
