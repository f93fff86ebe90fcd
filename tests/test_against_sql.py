"""Compare every query that has a SQL equivalent against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import NO_COALESCE_CONF, assert_matches_sql, configured, get_data_dir
from workhorizon.plans.analysis import occupations, regions, series, sheets
from workhorizon.plans.analysis import sql as analysis_sql
from workhorizon.plans.dashboard import charts, pages, publish, selections
from workhorizon.plans.dashboard import sql as dashboard_sql
from workhorizon.plans.forecast import export, facts, preprocess, tables
from workhorizon.plans.forecast import sql as forecast_sql
from workhorizon.plans.history import comparisons, store
from workhorizon.plans.history import sql as history_sql
from workhorizon.plans.industries import spellings
from workhorizon.plans.industries import sql as industries_sql
from workhorizon.plans.quality import losses, reconcile
from workhorizon.plans.quality import sql as quality_sql
from workhorizon.plans.revisions import merge, refresh, republish
from workhorizon.plans.revisions import sql as revisions_sql
from workhorizon.streaming import releases as release_streams
from workhorizon.streaming import revisions as revision_streams
from workhorizon.streaming import sheets as sheet_streams
from workhorizon.streaming import sql as streaming_sql

REFERENCE_SQL = {
    facts.build_demand_occupation: forecast_sql.DEMAND_OCCUPATION_FACT,
    facts.build_demand_industry: forecast_sql.DEMAND_INDUSTRY_FACT,
    facts.build_employment_occupation: forecast_sql.EMPLOYMENT_OCCUPATION_FACT,
    facts.build_employment_industry: forecast_sql.EMPLOYMENT_INDUSTRY_FACT,
    tables.openings_by_region: forecast_sql.OPENINGS_BY_REGION,
    tables.employment_share: forecast_sql.EMPLOYMENT_SHARE,
    tables.openings_by_broad: forecast_sql.OPENINGS_BY_BROAD,
    tables.employment_by_broad: forecast_sql.EMPLOYMENT_BY_BROAD,
    tables.growth_by_broad: forecast_sql.GROWTH_BY_BROAD,
    tables.openings_by_teer: forecast_sql.OPENINGS_BY_TEER,
    tables.employment_by_teer: forecast_sql.EMPLOYMENT_BY_TEER,
    tables.growth_by_teer: forecast_sql.GROWTH_BY_TEER,
    tables.openings_by_two_digit: forecast_sql.OPENINGS_BY_TWO_DIGIT,
    tables.employment_by_two_digit: forecast_sql.EMPLOYMENT_BY_TWO_DIGIT,
    tables.growth_by_two_digit: forecast_sql.GROWTH_BY_TWO_DIGIT,
    tables.openings_by_occupation: forecast_sql.OPENINGS_BY_OCCUPATION,
    tables.employment_by_occupation: forecast_sql.EMPLOYMENT_BY_OCCUPATION,
    tables.growth_by_occupation: forecast_sql.GROWTH_BY_OCCUPATION,
    tables.openings_by_sector: forecast_sql.OPENINGS_BY_SECTOR,
    tables.employment_by_sector: forecast_sql.EMPLOYMENT_BY_SECTOR,
    tables.growth_by_sector: forecast_sql.GROWTH_BY_SECTOR,
    tables.top_industry_openings: forecast_sql.TOP_INDUSTRY_OPENINGS,
    tables.top_industry_employment: forecast_sql.TOP_INDUSTRY_EMPLOYMENT,
    tables.top_industry_growth: forecast_sql.TOP_INDUSTRY_GROWTH,
    preprocess.preprocess_forecast: forecast_sql.SAVED_RESULT_TOTALS,
    preprocess.load_result_catalog: forecast_sql.RESULT_CATALOG,
    export.export_area_workbooks: forecast_sql.AREA_WORKBOOK_TOTALS,
    pages.region_overview: dashboard_sql.REGION_OVERVIEW,
    pages.occupation_drilldown: dashboard_sql.OCCUPATION_DRILLDOWN,
    pages.industry_overview: dashboard_sql.INDUSTRY_OVERVIEW,
    selections.filter_options: dashboard_sql.FILTER_OPTIONS,
    selections.resolve_page_selections: dashboard_sql.SELECTION_SUMMARIES,
    selections.intersect_selections: dashboard_sql.SELECTION_INTERSECTIONS,
    selections.unoffered_choices: dashboard_sql.UNAVAILABLE_CHOICES,
    charts.pie_shares: dashboard_sql.PIE_SHARES,
    charts.order_by_median: dashboard_sql.MEDIAN_ORDER,
    charts.component_captions: dashboard_sql.COMPONENT_CAPTIONS,
    charts.measure_captions: dashboard_sql.MEASURE_CAPTIONS,
    publish.build_dashboard_pages: dashboard_sql.DASHBOARD_CHART_ROWS,
    publish.publish_stacks_and_pies: dashboard_sql.STACKS_AND_PIES,
    publish.show_saved_selection: dashboard_sql.DEFAULT_SELECTION,
    comparisons.release_forecast_changes: history_sql.RELEASE_CHANGES,
    comparisons.backtest_forecast_accuracy: history_sql.FORECAST_ACCURACY,
    store.build_forecast_history: history_sql.FIGURE_HISTORY,
    sheets.drop_constant_columns: analysis_sql.CONSTANT_COLUMNS,
    sheets.pivot_measures: analysis_sql.PIVOTED_MEASURES,
    sheets.natural_full_join: analysis_sql.OPENINGS_WITH_EMPLOYMENT,
    sheets.hierarchy_rollup: analysis_sql.HIERARCHY_ROLLUP,
    series.first_period_value: analysis_sql.FIRST_PERIOD_VALUE,
    series.series_cagr: analysis_sql.SERIES_GROWTH,
    series.nest_series: analysis_sql.NESTED_SERIES,
    series.apply_per_series: analysis_sql.MAX_DRAWDOWN,
    series.fill_blank_years: analysis_sql.FILLED_YEARS,
    series.employment_trend_fit: analysis_sql.TREND_FIT,
    occupations.occupation_outlook: analysis_sql.OCCUPATION_OUTLOOK,
    occupations.top_occupation_openings: analysis_sql.TOP_OCCUPATION_OPENINGS,
    occupations.replacement_rate_model: analysis_sql.REPLACEMENT_RATES,
    regions.location_quotients: analysis_sql.LOCATION_QUOTIENTS,
    regions.shift_share: analysis_sql.SHIFT_SHARE,
    regions.balance_regional_employment: analysis_sql.BALANCED_EMPLOYMENT,
    losses.blank_cell_losses: quality_sql.BLANK_CELL_LOSSES,
    losses.repeated_series_report: quality_sql.DUPLICATE_SERIES,
    losses.industry_match_audit: quality_sql.INDUSTRY_MATCH_AUDIT,
    losses.hidden_drilldown_cells: quality_sql.HIDDEN_DRILLDOWN_CELLS,
    reconcile.total_area_reconciliation: quality_sql.TOTAL_AREA_GAPS,
    reconcile.openings_identity_check: quality_sql.OPENINGS_IDENTITY_GAPS,
    reconcile.expansion_employment_check: quality_sql.EXPANSION_EMPLOYMENT_GAPS,
    reconcile.occupation_industry_reconciliation: quality_sql.OCCUPATION_INDUSTRY_GAPS,
    spellings.fuzzy_full_join: industries_sql.CLOSE_NAMES,
    spellings.industry_spelling_clusters: industries_sql.SPELLING_CLUSTERS,
    spellings.industry_mapping_issues: industries_sql.MAPPING_ISSUES,
    merge.merge_employment_revisions: revisions_sql.MERGED_EMPLOYMENT,
    refresh.refresh_growth_after_revisions: revisions_sql.REFRESHED_GROWTH,
    republish.republish_after_revisions: revisions_sql.CHANGED_FIGURES,
    revision_streams.stream_latest_cells: streaming_sql.LATEST_CELLS,
    revision_streams.stream_revision_activity: streaming_sql.REVISION_ACTIVITY,
    sheet_streams.stream_openings_by_broad: streaming_sql.CURRENT_OPENINGS_BY_BROAD,
    sheet_streams.stream_sector_employment: streaming_sql.YEARLY_SECTOR_EMPLOYMENT,
    release_streams.stream_release_readiness: streaming_sql.RELEASE_READINESS,
}


@pytest.fixture(scope="module", params=["sample", "awkward rows"])
def comparisons(request, spark, awkward_folder):
    """Run the selected comparisons in a thread pool, since each leaves most cores idle."""
    use_sample = request.param == "sample"
    data_dir = get_data_dir("sf0.01") if use_sample else awkward_folder
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(query):
        assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)

    with configured(spark, {} if use_sample else NO_COALESCE_CONF), ThreadPoolExecutor(
        4
    ) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
