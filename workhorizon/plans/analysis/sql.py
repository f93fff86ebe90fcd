"""DuckDB SQL reference queries for the analyses with deterministic results."""

from workhorizon.plans.forecast.sql import (
    AREA,
    CODE_LABEL_JOINS,
    DEMAND_YEARS,
    EMPLOYMENT_YEARS,
    OCCUPATION_DEMAND,
    OCCUPATION_END_POINTS,
    ROW_TOTAL,
    DEMAND_VARIABLES,
    cells_of,
    strict_sum,
    ten_year_growth,
)

OCCUPATION_JOIN_CONDITION = """a.noc IS NOT DISTINCT FROM b.noc AND a.area IS NOT DISTINCT FROM b.area
    AND a.description IS NOT DISTINCT FROM b.description"""
_COALESCED_OCCUPATION_KEYS = """coalesce(a.noc, b.noc) AS noc,
    coalesce(a.description, b.description) AS description, coalesce(a.area, b.area) AS area"""

OCCUPATION_YEARLY_TOTALS = f"""(SELECT noc, description, area, year, sum(value) AS figure
    FROM {cells_of("employment_occupation")} GROUP BY ALL)"""
_INDUSTRY_YEARLY_TOTALS = f"""(SELECT industry, area, year, sum(value) AS figure
    FROM {cells_of("employment_industry")} GROUP BY ALL)"""
_PERIOD = """min(year) FILTER (figure IS NOT NULL) AS first_year,
    max(year) FILTER (figure IS NOT NULL) AS last_year"""
_BASE_EMPLOYMENT = f"""(SELECT noc, {AREA} AS area, sum(y2024) AS employment FROM employment_occupation
    WHERE y2024 > 0 AND noc IS NOT NULL AND geographic_area IS NOT NULL GROUP BY ALL)"""


def _column_profiles(table_name: str, *protected_columns: str) -> str:
    year_columns = [
        f"y{year}"
        for year in (DEMAND_YEARS if "demand" in table_name else EMPLOYMENT_YEARS)
    ]
    return " UNION ALL ".join(
        f"""SELECT '{table_name}' AS table_name, '{column}' AS column_name,
            count(DISTINCT [{column}]) <= 1 AS is_constant,
            count(*) - count({column}) AS null_count,
            NOT is_constant OR {column in (*protected_columns, "geographic_area", *year_columns)} AS kept
        FROM {table_name}"""
        for column in (
            "noc",
            "description",
            "industry",
            "variable",
            "geographic_area",
            *year_columns,
        )
    )


CONSTANT_COLUMNS = f"""
{_column_profiles("demand_occupation", "noc", "description", "variable")}
UNION ALL {_column_profiles("demand_industry", "industry", "variable")}
UNION ALL {_column_profiles("employment_occupation", "noc", "description")}
UNION ALL {_column_profiles("employment_industry", "industry")}"""

PIVOTED_MEASURES = f"""
SELECT industry, area, year,
    max(value) FILTER (variable = 'Expansion Demand') AS expansion_demand,
    max(value) FILTER (variable = 'Replacement Demand') AS replacement_demand,
    max(value) FILTER (variable = 'Job Openings') AS job_openings
FROM {cells_of("demand_industry")}
WHERE variable IN {DEMAND_VARIABLES}
GROUP BY ALL
HAVING count(*) = count(DISTINCT variable)"""

OPENINGS_WITH_EMPLOYMENT = f"""
SELECT {_COALESCED_OCCUPATION_KEYS}, a.y2025 AS job_openings, b.y2024 AS employment,
    if(a.side IS NULL OR b.side IS NULL, coalesce(a.side, b.side), 'both') AS found_in
FROM (SELECT *, {AREA} AS area, 'demand' AS side FROM demand_occupation
    WHERE variable = 'Job Openings') a
FULL JOIN (SELECT *, {AREA} AS area, 'employment' AS side FROM employment_occupation) b
    ON {OCCUPATION_JOIN_CONDITION}"""

HIERARCHY_ROLLUP = f"""
SELECT level, area, if(level IN ('broad', 'two_digit'), broad, NULL) AS broad,
    if(level IN ('teer', 'two_digit'), teer, NULL) AS teer, year,
    coalesce(sum(value), 0) AS employment, count(*) - count(value) AS blank_cells
FROM {cells_of("employment_occupation")} {CODE_LABEL_JOINS},
    (VALUES ('area'), ('broad'), ('teer'), ('two_digit')) AS levels(level)
GROUP BY ALL"""

FIRST_PERIOD_VALUE = f"""
SELECT industry, area, {_PERIOD}, last_year - first_year AS span,
    arg_min(figure, year) AS first_value, count(figure)::INT AS years_reported
FROM {_INDUSTRY_YEARLY_TOTALS}
GROUP BY industry, area"""

SERIES_GROWTH = f"""
SELECT noc, description, area, first_year, last_year,
    CASE WHEN first_year = last_year THEN if(first = 0, 'NaN'::DOUBLE, 0)
        WHEN last_year - first_year = 1 THEN last / first - 1
        WHEN last / first < 0 THEN 'NaN'::DOUBLE
        ELSE pow(last / first, 1 / (last_year - first_year)) - 1 END AS growth
FROM (SELECT noc, description, area, {_PERIOD},
        arg_min(figure, year) AS first, arg_max(figure, year) AS last
    FROM {OCCUPATION_YEARLY_TOTALS} GROUP BY ALL)"""

NESTED_SERIES = f"""
SELECT industry, area, list(struct_pack(year, value) ORDER BY year, value) AS points,
    count(*)::INT AS point_count
FROM {cells_of("employment_industry")}
GROUP BY ALL"""

MAX_DRAWDOWN = f"""
SELECT noc, description, area, max((peak - figure) / peak) FILTER (peak > 0) AS result
FROM (SELECT *, max(figure) OVER (PARTITION BY noc, description, area ORDER BY year) AS peak
    FROM {OCCUPATION_YEARLY_TOTALS})
GROUP BY ALL"""

FILLED_YEARS = f"""
SELECT noc, description, area, year,
    coalesce(v0 + (v1 - v0) * (year - t0) / (t1 - t0), v0, v1) AS value,
    CASE WHEN t0 + t1 IS NOT NULL THEN 'interpolated'
        WHEN coalesce(t0, t1) IS NOT NULL THEN 'carried' ELSE 'unfilled' END AS method
FROM (SELECT *, last_value(figure IGNORE NULLS) OVER up AS v0,
        last_value(figure IGNORE NULLS) OVER down AS v1,
        max(year) FILTER (figure IS NOT NULL) OVER up AS t0,
        min(year) FILTER (figure IS NOT NULL) OVER down AS t1
    FROM {OCCUPATION_YEARLY_TOTALS}
    WINDOW up AS (PARTITION BY noc, description, area ORDER BY year),
        down AS (PARTITION BY noc, description, area ORDER BY year DESC))
WHERE figure IS NULL"""

TREND_FIT = f"""
SELECT noc, description, area, point_count, if(abs(slope) <= 1e-7, 0, slope) AS slope,
    if(abs(projected) <= 1e-7, 0, projected) AS projected, if(abs(fit) <= 1e-7, 0, fit) AS r_squared
FROM (SELECT noc, description, area, count(figure)::INT AS point_count,
        regr_slope(figure, year - 2035) AS slope, regr_intercept(figure, year - 2035) AS projected,
        if(min(figure) < max(figure), regr_r2(figure, year - 2035), NULL) AS fit
    FROM {OCCUPATION_YEARLY_TOTALS} GROUP BY ALL)
WHERE point_count >= 3"""

OCCUPATION_OUTLOOK = f"""
SELECT noc, description, area, broad, teer, job_openings, first AS employment,
    {ten_year_growth("first", "last")} AS growth,
    if(first > 0, job_openings / first, NULL) AS openings_rate
FROM (SELECT {_COALESCED_OCCUPATION_KEYS}, job_openings, first, last
    FROM (SELECT noc, description, {AREA} AS area, {strict_sum(ROW_TOTAL)} AS job_openings
        FROM demand_occupation WHERE variable = 'Job Openings' GROUP BY ALL) a
    FULL JOIN {OCCUPATION_END_POINTS} b ON {OCCUPATION_JOIN_CONDITION})
{CODE_LABEL_JOINS}"""

TOP_OCCUPATION_OPENINGS = f"""
SELECT area, noc, description, job_openings, (rank() OVER best)::INT AS openings_rank,
    job_openings / sum(job_openings) OVER whole AS share,
    sum(job_openings) OVER best / sum(job_openings) OVER whole AS cumulative_share
FROM {OCCUPATION_DEMAND}
WHERE job_openings > 0
WINDOW whole AS (PARTITION BY area), best AS (PARTITION BY area ORDER BY job_openings DESC)
QUALIFY openings_rank <= 50"""

REPLACEMENT_RATES = f"""
WITH observations AS (
    SELECT broad, teer, x, y, sum(x * y) OVER peers / sum(x * x) OVER peers AS slope
    FROM (SELECT noc, area, year, avg(value) AS y FROM {cells_of("demand_occupation")}
        WHERE variable = 'Replacement Demand' GROUP BY ALL)
    JOIN (SELECT noc, area, year + 1 AS year, avg(value) AS x
        FROM {cells_of("employment_occupation")} GROUP BY ALL) USING (noc, area, year)
    {CODE_LABEL_JOINS}
    WHERE area <> 'Orvandia' AND x > 0 AND y IS NOT NULL
    WINDOW peers AS (PARTITION BY broad, teer))
SELECT broad, teer, count(*) AS observation_count, max(slope) AS rate,
    sqrt(avg(pow(y - slope * x, 2))) AS rmse
FROM observations
GROUP BY ALL"""

LOCATION_QUOTIENTS = f"""
WITH shares AS (
    SELECT *, employment / sum(employment) OVER (PARTITION BY area) AS share FROM {_BASE_EMPLOYMENT})
SELECT a.area, a.noc, a.employment, a.share AS local_share, b.share AS total_share,
    a.share / b.share AS quotient
FROM shares a LEFT JOIN (FROM shares WHERE area = 'Orvandia') b USING (noc)
WHERE a.area <> 'Orvandia'"""

SHIFT_SHARE = f"""
WITH cells AS (
    SELECT noc, {AREA} AS area, sum(y2024) AS first, sum(y2034) AS last FROM employment_occupation
    WHERE noc || geographic_area IS NOT NULL AND y2024 + y2034 IS NOT NULL GROUP BY ALL),
overall AS (
    SELECT if(sum(first) > 0, sum(last) / sum(first) - 1, 0) AS rate
    FROM cells WHERE area = 'Orvandia'),
own AS (SELECT noc, last / first - 1 AS own_rate FROM cells WHERE area = 'Orvandia' AND first > 0),
effects AS (
    SELECT area, sum(first) AS employment, sum(last - first) AS employment_change,
        sum(first * rate) AS a, sum(first * (coalesce(own_rate, rate) - rate)) AS b,
        sum(last - first * (1 + coalesce(own_rate, rate))) AS c
    FROM cells LEFT JOIN own USING (noc), overall
    WHERE area <> 'Orvandia' GROUP BY ALL)
SELECT area, employment, employment_change, if(abs(a) <= 1e-6, 0, a) AS overall_effect,
    if(abs(b) <= 1e-6, 0, b) AS mix_effect, if(abs(c) <= 1e-6, 0, c) AS local_effect
FROM effects"""

_SCALING_STEPS = ", ".join(f"""step{step + 1} AS (SELECT * REPLACE (
        balanced * {key}_target / sum(balanced) OVER (PARTITION BY {key}) AS balanced)
    FROM step{step})""" for step, key in enumerate(("area", "noc") * 10))

BALANCED_EMPLOYMENT = f"""
WITH step0 AS (
    SELECT noc, area, employment AS original, employment AS balanced,
        coalesce(by_noc, sum(employment) OVER (PARTITION BY noc)) AS noc_target,
        coalesce(by_area, sum(employment) OVER (PARTITION BY area)) AS area_target
    FROM {_BASE_EMPLOYMENT}
    LEFT JOIN (SELECT noc, employment AS by_noc FROM {_BASE_EMPLOYMENT} WHERE area = 'Orvandia') USING (noc)
    LEFT JOIN (SELECT {AREA} AS area, sum(y2024) AS by_area FROM employment_industry
        WHERE y2024 > 0 GROUP BY ALL) USING (area)
    WHERE area <> 'Orvandia'),
{_SCALING_STEPS}
SELECT noc, area, original, balanced FROM step20"""
