"""DuckDB SQL reference queries for the dashboard."""

from workhorizon.plans.forecast.sql import (
    ALL_RESULTS,
    CODE_LABEL_JOINS,
    EMPLOYMENT_SHARE,
    FINITE_SUM,
    OCCUPATION_DEMAND,
    OCCUPATION_END_POINTS,
    OPENINGS_BY_OCCUPATION,
    OPENINGS_BY_REGION,
    RESULT_METADATA,
    union_results_sql,
    ten_year_growth,
    within_two_edits,
)

_DEFAULT_BROAD = "(SELECT broad FROM noc_broad WHERE broad_num = '6')"
_DEFAULT_TEER = "(SELECT teer FROM noc_teer WHERE teer_num = '5')"
_SOURCES = "('openings_by_region', 'openings_by_occupation', 'top_industry_openings')"
_PAGE = """CASE link_group WHEN 'region1' THEN 'region' WHEN 'drilldown' THEN 'occupation'
    ELSE 'industry' END"""

OCCUPATIONS_WITH_OPENINGS = (
    f"(SELECT * FROM {OCCUPATION_DEMAND} {CODE_LABEL_JOINS} WHERE job_openings > 0)"
)


def _format_count(value: str) -> str:
    return f"coalesce(format('{{:,}}', round_even({value}, 0)::BIGINT), 'NA')"


def _format_percent(value: str) -> str:
    return f"""CASE WHEN isinf({value}) THEN 'Inf' WHEN {value} IS NULL OR isnan({value}) THEN 'NA'
        WHEN printf('%.1f', 100 * {value}) = '-0.0' THEN '0.0%'
        ELSE printf('%.1f%%', 100 * {value}) END"""


def _component_caption(category: str) -> str:
    return f"""coalesce({category}, 'NA') || chr(10) || ' Job Openings: '
        || {_format_count("job_openings")} || chr(10) || component || ': ' || {_format_count("value")}"""


def _measure_caption(category: str, formatted_value: str) -> str:
    return f"coalesce({category}, 'NA') || chr(10) || 'Value = ' || {formatted_value}"


def _page_query(link_group: str, label_columns: str, predicate: str = "true") -> str:
    return f"""
SELECT dataset, position, area, {label_columns}, component, value, job_openings, colour
FROM {union_results_sql(link_group)}
WHERE area = 'Orvandia' AND {predicate}
QUALIFY bool_or(dataset IN {_SOURCES}) OVER ()"""


REGION_OVERVIEW = _page_query("region1", "category")
INDUSTRY_OVERVIEW = _page_query("region_jo_ind", "category")
OCCUPATION_DRILLDOWN = _page_query(
    "drilldown",
    "broad, teer, noc, description",
    f"broad = {_DEFAULT_BROAD} AND teer = {_DEFAULT_TEER}",
)


def _reachable_rows_query(results_relation: str) -> str:
    return f"""(SELECT * FROM (
        SELECT {_PAGE} AS page, * REPLACE (if(link_group = 'drilldown', broad, NULL) AS broad,
            if(link_group = 'drilldown', teer, NULL) AS teer)
        FROM {results_relation})
    WHERE area IS NOT NULL AND (page <> 'occupation' OR broad || teer IS NOT NULL)
    QUALIFY bool_or(dataset IN {_SOURCES}) OVER (PARTITION BY page, area, broad, teer))"""


_REACHABLE_ROWS = _reachable_rows_query(ALL_RESULTS)

_CHART_ROWS = f"""(SELECT dataset, area, position, page, broad, teer,
    component, job_openings, colour,
    if(dataset = 'openings_by_region', component, r.category) AS category, value,
    CASE WHEN dataset = 'employment_share' THEN NULL
        WHEN dataset = 'openings_by_region' THEN {_component_caption("''")}
        WHEN dataset LIKE '%openings%' THEN {_component_caption("r.category")}
        WHEN dataset LIKE '%growth%' THEN {_measure_caption("r.category", _format_percent("value"))}
        ELSE {_measure_caption("r.category", _format_count("value"))} END AS caption
FROM {_REACHABLE_ROWS} r)"""

DASHBOARD_CHART_ROWS = f"""
SELECT dataset, area, position, page, broad, teer, category, value, caption FROM {_CHART_ROWS}"""

STACKS_AND_PIES = f"""
WITH results AS MATERIALIZED (FROM {ALL_RESULTS}),
orders AS (
    SELECT dataset, category, median(value) AS median_value,
        row_number() OVER (PARTITION BY dataset ORDER BY median(value), category) AS median_order
    FROM results WHERE dataset LIKE '%openings%' AND category IS NOT NULL
    GROUP BY dataset, category),
drawn AS (
    SELECT *, if(dataset IN ('openings_by_region', 'employment_share'),
        round_even(value, 0), NULL)::BIGINT AS rounded
    FROM {_reachable_rows_query("results")} WHERE dataset LIKE '%openings%' OR dataset = 'employment_share')
SELECT dataset, area, position, page, broad, teer,
    if(dataset = 'openings_by_region', component, drawn.category) AS category,
    component, value, job_openings, colour, rounded,
    if(rounded >= 0, rounded, NULL)
        / nullif(sum(rounded) FILTER (rounded >= 0) OVER (PARTITION BY dataset, area), 0) AS share,
    median_value, median_order
FROM drawn LEFT JOIN orders USING (dataset, category)"""

DEFAULT_SELECTION = f"""
SELECT dataset, position, page, area, broad, teer, category, component, value, job_openings, colour,
    caption
FROM {_CHART_ROWS}
WHERE area = 'Orvandia'
    AND (page <> 'occupation' OR broad = {_DEFAULT_BROAD} AND teer = {_DEFAULT_TEER})"""

SELECTION_SUMMARIES = f"""
SELECT selection_id, listed.dataset, count(r.position) AS row_count, {FINITE_SUM} AS value_sum
FROM page_selections s
JOIN {RESULT_METADATA} ON s.page = {_PAGE}
LEFT JOIN {_REACHABLE_ROWS} r ON r.dataset = listed.dataset
    AND r.area = coalesce(s.geographic_area, 'Orvandia')
    AND r.broad IS NOT DISTINCT FROM
        if(s.page = 'occupation', coalesce(s.broad, {_DEFAULT_BROAD}), NULL)
    AND r.teer IS NOT DISTINCT FROM
        if(s.page = 'occupation', coalesce(s.teer, {_DEFAULT_TEER}), NULL)
GROUP BY ALL"""

FILTER_OPTIONS = f"""
SELECT control, choice,
    (row_number() OVER (PARTITION BY control ORDER BY choice))::INT AS choice_number,
    count(area || broad || teer) AS key_count
FROM (SELECT *, unnest(['area', 'broad', 'teer']) AS control, unnest([area, broad, teer]) AS choice
    FROM (SELECT DISTINCT area, broad, teer FROM {OCCUPATIONS_WITH_OPENINGS}))
WHERE choice IS NOT NULL
GROUP BY control, choice"""

SELECTION_INTERSECTIONS = f"""
SELECT selection_id, count(k.area) AS key_count, coalesce(sum(series), 0)::BIGINT AS series_count
FROM page_selections s
LEFT JOIN (SELECT area, broad, teer, count(*) AS series FROM {OCCUPATIONS_WITH_OPENINGS} GROUP BY ALL) k
    ON k.area = coalesce(s.geographic_area, k.area) AND k.broad = coalesce(s.broad, k.broad)
    AND k.teer = coalesce(s.teer, k.teer)
WHERE page = 'occupation'
GROUP BY ALL"""

PIE_SHARES = f"""
WITH slices AS (
    SELECT 'openings' AS pie, area, component AS slice, round_even(value, 0)::BIGINT AS rounded
    FROM ({OPENINGS_BY_REGION})
    UNION ALL
    SELECT 'employment', area, if(position = 1, 'own', 'other'), round_even(value, 0)::BIGINT
    FROM ({EMPLOYMENT_SHARE}))
SELECT *, if(rounded >= 0, rounded, NULL)
    / nullif(sum(rounded) FILTER (rounded >= 0) OVER (PARTITION BY pie, area), 0) AS share
FROM slices"""

MEDIAN_ORDER = f"""
SELECT description, median(value) AS median_value,
    row_number() OVER (ORDER BY median(value), description) AS ordinal
FROM ({OPENINGS_BY_OCCUPATION})
WHERE description IS NOT NULL
GROUP BY description"""

COMPONENT_CAPTIONS = f"""
SELECT noc, description, area, component, {_component_caption("description")} AS caption
FROM ({OPENINGS_BY_OCCUPATION})"""

MEASURE_CAPTIONS = f"""
SELECT noc, description, area,
    {_measure_caption("description", _format_count("first"))} AS employment_caption,
    {_measure_caption("description", _format_percent("growth"))} AS growth_caption
FROM (SELECT *, {ten_year_growth("first", "last")} AS growth FROM {OCCUPATION_END_POINTS})"""

UNAVAILABLE_CHOICES = f"""
WITH offered AS MATERIALIZED ({FILTER_OPTIONS}),
unoffered AS MATERIALIZED (
    SELECT control, choice, count(*) AS selection_count
    FROM (SELECT unnest(['area', 'broad', 'teer']) AS control,
            unnest([geographic_area, broad, teer]) AS choice
        FROM page_selections WHERE page = 'occupation')
    ANTI JOIN offered USING (control, choice)
    WHERE choice IS NOT NULL GROUP BY ALL)
SELECT control, choice, selection_count, first(b ORDER BY distance, b) AS suggestion
FROM unoffered
LEFT JOIN (SELECT control, a AS choice, b, distance
    FROM {within_two_edits("SELECT choice FROM unoffered", "SELECT choice FROM offered")}
    JOIN offered ON offered.choice = b) USING (control, choice)
GROUP BY ALL"""
