"""DuckDB SQL equivalents of the release history queries."""

from workhorizon.plans.forecast.sql import AREA, strict_sum

_SHARED_OPENINGS = (
    "variable = 'Job Openings' AND year > first_year AND year <= last_year"
)
_VALID_RELEASES = f"""
WITH figures AS MATERIALIZED (
    SELECT *, {AREA} AS area FROM forecast_figures
    WHERE geographic_area IS NOT NULL AND year IS NOT NULL),
coverage AS (
    SELECT release_id, variable, list_sort(list(DISTINCT year)) AS years,
        list_sort(list(DISTINCT area)) AS areas
    FROM figures GROUP BY ALL),
valid AS MATERIALIZED (
    SELECT release_id, forecast_id, e.years[1] AS base_year, row_number() OVER timeline AS place,
        lead(release_id) OVER timeline AS next_id
    FROM forecast_releases
    JOIN (FROM coverage WHERE variable = 'Employment') e USING (release_id)
    JOIN (FROM coverage WHERE variable = 'Job Openings') o USING (release_id)
    WHERE published_at IS NOT NULL AND e.years = range(e.years[1], e.years[1] + 11)
        AND o.years = e.years[2:] AND e.areas = o.areas AND len(e.areas) = 8
    WINDOW timeline AS (PARTITION BY forecast_id ORDER BY published_at, release_id))"""

RELEASE_CHANGES = f"""{_VALID_RELEASES},
pairs AS (
    SELECT n.release_id AS new_release_id, n.forecast_id, o.release_id AS old_release_id,
        if(abs(n.base_year - o.base_year) < 10, greatest(n.base_year, o.base_year), NULL)
            AS first_year,
        if(first_year IS NULL, NULL, least(n.base_year, o.base_year) + 10) AS last_year
    FROM valid o JOIN valid n ON n.release_id = o.next_id),
occupations AS (
    SELECT pairs.*, release_id, area, noc, description,
        {strict_sum("value", _SHARED_OPENINGS)} AS total,
        sum(value) FILTER (variable = 'Employment' AND year = first_year) AS a,
        sum(value) FILTER (variable = 'Employment' AND year = last_year) AS b
    FROM pairs JOIN figures ON release_id IN (old_release_id, new_release_id) GROUP BY ALL),
sides AS (
    SELECT *, CASE WHEN span IS NULL THEN NULL WHEN span = 1 THEN ratio - 1
        WHEN ratio < 0 THEN 'NaN'::DOUBLE ELSE pow(ratio, 1 / span) - 1 END AS growth
    FROM (SELECT new_release_id, area, release_id, last_year - first_year AS span,
            if(span IS NULL, NULL, coalesce(sum(total), 0)) AS openings,
            coalesce(sum(b), 0) * pow(coalesce(sum(a), 0), -1) AS ratio
        FROM occupations GROUP BY new_release_id, area, release_id, span))
SELECT new_release_id, area, forecast_id, old_release_id, first_year, last_year,
    o.openings AS old_openings, n.openings AS new_openings,
    n.openings - o.openings AS openings_change,
    o.growth AS old_growth, n.growth AS new_growth, n.growth - o.growth AS growth_change
FROM (FROM sides WHERE release_id <> new_release_id) o
FULL JOIN (FROM sides WHERE release_id = new_release_id) n USING (new_release_id, area)
JOIN pairs USING (new_release_id)"""

FORECAST_ACCURACY = f"""{_VALID_RELEASES},
cells AS MATERIALIZED (
    SELECT forecast_id, place, base_year, noc, area, year, {strict_sum("value")} AS figure
    FROM figures JOIN valid USING (release_id) WHERE variable = 'Employment' GROUP BY ALL),
outcomes AS (
    FROM cells SEMI JOIN (
        SELECT forecast_id, base_year AS year, max(place) AS place FROM valid GROUP BY ALL)
    USING (forecast_id, year, place))
SELECT forecast_id, area, year - f.base_year AS years_ahead, count(*) AS comparison_count,
    sum(f.figure - o.figure) / nullif(sum(abs(o.figure)), 0) AS bias,
    sum(abs(f.figure - o.figure)) / nullif(sum(abs(o.figure)), 0) AS relative_error
FROM cells f JOIN outcomes o USING (forecast_id, noc, area, year)
WHERE f.place < o.place AND f.base_year < year AND f.figure + o.figure IS NOT NULL
GROUP BY ALL"""

FIGURE_HISTORY = f"""{_VALID_RELEASES},
cells AS (
    SELECT forecast_id, noc, variable, area, year, release_id, place, next_id,
        sum(value ORDER BY value) AS value
    FROM figures JOIN valid USING (release_id) GROUP BY ALL)
SELECT forecast_id, noc, variable, area, year, first(release_id ORDER BY place) AS from_release_id,
    last(next_id ORDER BY place) AS to_release_id, value
FROM (SELECT *, place - row_number() OVER (
        PARTITION BY forecast_id, noc, variable, area, year, value ORDER BY place) AS run
    FROM cells)
GROUP BY forecast_id, noc, variable, area, year, value, run"""
