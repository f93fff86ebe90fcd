"""Batch DuckDB queries defining each stream's expected output once all input is processed."""

from workhorizon.plans.forecast.sql import (
    AREA,
    EMPLOYMENT_INDUSTRY_FACT,
    OPENINGS_BY_BROAD,
)
from workhorizon.plans.revisions.sql import LATEST_REVISIONS

LATEST_CELLS = f"""
SELECT noc, area, year, revision_id, is_deleted, revised AS value, revision_count
FROM {LATEST_REVISIONS}"""

REVISION_ACTIVITY = f"""
SELECT {AREA} AS area, revised_at::DATE AS revised_day, count(*) AS revision_count,
    count(*) FILTER (change_type = 'delete') AS delete_count,
    count(*) FILTER (received_at > revised_at + INTERVAL 24 HOURS) AS late_count
FROM (SELECT DISTINCT * FROM employment_revisions)
WHERE revised_at IS NOT NULL
GROUP BY ALL"""

CURRENT_OPENINGS_BY_BROAD = f"""
SELECT area, broad, component, value, job_openings FROM ({OPENINGS_BY_BROAD})"""

YEARLY_SECTOR_EMPLOYMENT = f"""
SELECT area, aggregate_industry, year, coalesce(sum(value), 0) AS employment
FROM ({EMPLOYMENT_INDUSTRY_FACT})
WHERE year IS NOT NULL
GROUP BY ALL"""

RELEASE_READINESS = """
WITH expected AS (
    SELECT release_id, unnest(['demand_industry.xlsx', 'demand_occupation.xlsx',
        'employment_industry.xlsx', 'employment_occupation.xlsx', 'industry_mapping.csv',
        'noc_broad.csv', 'noc_teer.csv']) AS file_name
    FROM (SELECT DISTINCT release_id FROM release_files)),
copies AS (
    SELECT release_id, file_name, file_id, received_at,
        row_number() OVER (PARTITION BY release_id, file_name ORDER BY received_at, file_id) AS copy
    FROM expected LEFT JOIN release_files USING (release_id, file_name))
SELECT release_id,
    coalesce(string_agg(file_name, ',' ORDER BY file_name) FILTER (file_id IS NULL), '')
        AS missing_files,
    count(*) FILTER (copy > 1) AS resent_count,
    if(missing_files = '', last(file_id ORDER BY received_at, file_id) FILTER (copy = 1), NULL)
        AS completed_by
FROM copies
GROUP BY release_id"""
