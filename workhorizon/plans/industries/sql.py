"""DuckDB SQL equivalents of the name-matching queries that have exact results."""

from workhorizon.plans.forecast.sql import within_two_edits

SPELLINGS = """SELECT industry AS name
    FROM (SELECT industry FROM demand_industry UNION SELECT industry FROM employment_industry)
    WHERE industry IS NOT NULL"""
OFFICIAL_NAMES = """SELECT DISTINCT industry_name AS name FROM industry_mapping
    WHERE industry_name IS NOT NULL"""
_ALL_NAMES = f"{SPELLINGS} UNION {OFFICIAL_NAMES}"

CLOSE_NAMES = f"""
SELECT s.name AS source_industry, o.name AS industry_name, distance
FROM ({SPELLINGS}) s
LEFT JOIN {within_two_edits(SPELLINGS, OFFICIAL_NAMES)} ON a = s.name
FULL JOIN ({OFFICIAL_NAMES}) o ON b = o.name"""

SPELLING_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED {within_two_edits(_ALL_NAMES, _ALL_NAMES)},
reached(spelling, member) AS (
    SELECT a, b FROM links
    UNION
    SELECT spelling, b FROM reached JOIN links ON a = member)
SELECT spelling, coalesce(min(name), min(member)) AS cluster_name, count(*) AS cluster_size,
    count(name) AS official_count
FROM reached LEFT JOIN ({OFFICIAL_NAMES}) ON name = member
GROUP BY spelling"""

MAPPING_ISSUES = f"""
SELECT DISTINCT industry_name, 'no_sector' AS issue FROM industry_mapping
WHERE industry_name IS NOT NULL AND aggregate_industry IS NULL
UNION ALL
SELECT industry_name, 'several_sectors' FROM industry_mapping WHERE industry_name IS NOT NULL
GROUP BY industry_name HAVING count(DISTINCT aggregate_industry) > 1
UNION ALL
SELECT DISTINCT a, 'lookalike' FROM {within_two_edits(OFFICIAL_NAMES, OFFICIAL_NAMES)} WHERE a <> b
UNION ALL
SELECT industry_name, 'unused' FROM ({CLOSE_NAMES}) WHERE source_industry IS NULL"""
