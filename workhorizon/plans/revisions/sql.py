"""DuckDB reference queries for the results of applying all revisions."""

from workhorizon.plans.forecast.sql import (
    AREA,
    EMPLOYMENT_YEARS,
    cells_of,
    union_results_sql,
    ten_year_growth,
)

LATEST_REVISIONS = f"""(SELECT *, count(*) OVER (PARTITION BY noc, area, year) AS revision_count
    FROM (SELECT DISTINCT noc, {AREA} AS area, forecast_year AS year, revision_id, revised_at,
            change_type = 'delete' AS is_deleted, if(is_deleted, NULL, employment) AS revised
        FROM employment_revisions
        WHERE noc || geographic_area IS NOT NULL AND forecast_year IS NOT NULL
            AND revised_at IS NOT NULL AND change_type IN ('set', 'delete'))
    QUALIFY row_number() OVER (
        PARTITION BY noc, area, year ORDER BY revised_at DESC, revision_id DESC) = 1)"""

_REVISED_CELLS = f"""(SELECT noc, area, year, if(revision_id IS NULL, stated, revised) AS value,
        revision_id, is_deleted
    FROM (SELECT noc, area, year, sum(value) AS stated
        FROM {cells_of("employment_occupation")} GROUP BY ALL)
    FULL JOIN {LATEST_REVISIONS} USING (noc, area, year))"""

MERGED_EMPLOYMENT = f"""
SELECT noc, area, year, value, revision_id
FROM {_REVISED_CELLS}
WHERE noc || area IS NOT NULL AND is_deleted IS NOT TRUE"""

REFRESHED_GROWTH = f"""
SELECT area, broad, first AS employment, {ten_year_growth("first", "last")} AS growth
FROM (SELECT area, broad, coalesce(sum(value) FILTER (year = 2024), 0) AS first,
        coalesce(sum(value) FILTER (year = 2034), 0) AS last
    FROM {_REVISED_CELLS} LEFT JOIN noc_broad ON broad_num = substr(noc, 2, 1)
    WHERE year IN (2024, 2034)
    GROUP BY ALL HAVING count(revision_id) > 0)"""

_YEAR_COLUMNS = ", ".join(f"y{year}" for year in EMPLOYMENT_YEARS)
_CORRECTED_CELLS = ", ".join(
    f"coalesce(revised[{year}], if(count(s.noc) = 0, 0, sum(y{year})))"
    for year in EMPLOYMENT_YEARS
)
_EMPLOYMENT_FIGURES = f"""SELECT dataset, area, noc, category, sum(value) AS value
    FROM {union_results_sql("region1", "drilldown", reading="employment_occupation")} GROUP BY ALL"""

CHANGED_FIGURES = f"""
WITH sheet AS (SELECT *, {AREA} AS area FROM employment_occupation),
series AS (
    SELECT noc, area, map(list(year), list(coalesce(revised, 0))) AS revised
    FROM {LATEST_REVISIONS} WHERE year BETWEEN 2024 AND 2034 GROUP BY ALL),
titles AS (SELECT noc, min(description) AS title FROM sheet GROUP BY noc),
corrected AS MATERIALIZED (
    SELECT noc, description, geographic_area, {_YEAR_COLUMNS}
    FROM sheet ANTI JOIN series USING (noc, area)
    UNION ALL
    SELECT r.noc, title, r.area, {_CORRECTED_CELLS}
    FROM series r LEFT JOIN titles t ON t.noc = r.noc
    LEFT JOIN sheet s ON s.noc = r.noc AND s.area = r.area
    GROUP BY r.noc, title, r.area, revised),
earlier AS ({_EMPLOYMENT_FIGURES}),
later AS (WITH employment_occupation AS (FROM corrected) {_EMPLOYMENT_FIGURES})
SELECT * FROM (
    SELECT coalesce(a.dataset, b.dataset) AS dataset, coalesce(a.area, b.area) AS area,
        coalesce(a.noc, b.noc) AS noc, coalesce(a.category, b.category) AS category,
        CASE WHEN a.dataset IS NULL THEN 'added' WHEN b.dataset IS NULL THEN 'removed'
            WHEN if(isfinite(a.value) AND isfinite(b.value),
                abs(b.value - a.value) > 1e-9 * greatest(1, abs(a.value)),
                a.value IS DISTINCT FROM b.value) THEN 'changed' END AS change,
        a.value AS old_value, b.value AS new_value
    FROM earlier a FULL JOIN later b ON a.dataset = b.dataset AND a.area IS NOT DISTINCT FROM b.area
        AND a.noc IS NOT DISTINCT FROM b.noc AND a.category IS NOT DISTINCT FROM b.category)
WHERE change IS NOT NULL"""
