"""Dashboard jobs that transform saved results into chart-ready rows for one or all selections."""

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import run_concurrently, scratch_scope
from workhorizon.functions.formats import (
    component_caption,
    format_count,
    format_percent,
    format_measure_tooltip,
)
from workhorizon.operators.joins import join_lookup, null_safe_join
from workhorizon.operators.linked import is_complete_key, keys_by_choice, linked_filter
from workhorizon.operators.reshape import union_all
from workhorizon.plans.dashboard.charts import order_categories, with_pie_shares
from workhorizon.plans.dashboard.pages import PAGES, Page
from workhorizon.plans.dashboard.saved import SavedForecast
from workhorizon.plans.dashboard.selections import number_choices
from workhorizon.plans.forecast.facts import CODE_DIGIT_POSITIONS
from workhorizon.plans.forecast.inputs import TOTAL_AREA, Forecast
from workhorizon.plans.forecast.preprocess import save_results
from workhorizon.plans.forecast.results import (
    REGION_LINK,
    RESULTS_BY_NAME,
    RESULTS,
    ResultSpec,
    find_category_column,
)
from workhorizon.sources.folder import TableFolder

STACKED_BARS = [spec for spec in RESULTS if spec.chart == "openings"]
PIES = [spec for spec in RESULTS if spec.chart.endswith("_pie")]

_KEY_COLUMNS = ("dataset", "area", "position", "page", "broad", "teer", "category")
_VALUE_COLUMN_TYPES = {
    "component": "string",
    "value": "double",
    "job_openings": "double",
    "colour": "string",
}
_DISPLAY_COLUMN_TYPES = {
    "rounded": "long",
    "share": "double",
    "median_value": "double",
    "median_order": "long",
}


def publish_pages(
    saved_forecast: SavedForecast,
    published: TableFolder,
    default_area: str = TOTAL_AREA,
    only_stale: bool = False,
) -> TableFolder:
    """Overwrite the published dashboard tables, using only the saved results as input.

    Writes one ``<name>_page`` table per page (clustered by link key for data skipping),
    ``filter_options`` with the options for the five filters, ``filter_defaults`` and
    ``median_orders``. With ``only_stale``, skips tables whose source results were not rewritten.
    """

    def publish_table(
        name: str, source_names: Iterable[str], rows: Callable[[], DataFrame]
    ) -> DataFrame:
        source_versions = [
            saved_forecast.editions.get(source) for source in source_names
        ]
        if name in published and all(source_versions):
            if published.properties(name).get("made_from") == source_versions:
                return published.read(name)
        return published.replace(name, rows(), made_from=source_versions)

    def publish_page(page: Page, sort_order_df: DataFrame) -> None:
        source_names = (spec.name for spec in page.results)
        reusable_df = _current_source_rows(page, saved_forecast, published)
        publish_table(
            f"{page.name}_page",
            source_names,
            lambda: chart_rows(
                page, saved_forecast.results, sort_order_df, reusable_df
            ),
        )

    def publish_charts() -> None:
        source_names = (spec.name for spec in STACKED_BARS)
        sort_order_df = publish_table(
            "median_orders",
            source_names,
            lambda: _median_orders(saved_forecast.results),
        )
        run_concurrently(lambda page: publish_page(page, sort_order_df), PAGES)

    def publish_filters() -> None:
        defaults = {"area": default_area, **saved_forecast.default_labels}
        source_names = (page.source for page in PAGES)
        publish_table(
            "filter_options",
            source_names,
            lambda: _filter_options(saved_forecast.results),
        )
        published.replace(
            "filter_defaults", _filter_defaults(published.spark, defaults)
        )

    with scratch_scope(published.spark), published.transaction(
        replace_all=not only_stale
    ):
        run_concurrently(lambda step: step(), [publish_charts, publish_filters])
    return published


def read_page(published: TableFolder, page: Page, **key: str) -> DataFrame:
    """Read a page's published chart rows, filtered by the given link key values."""
    page_df = published.read(f"{page.name}_page")
    for name, value in key.items():
        page_df = page_df.filter(F.col(name) == value)
    return page_df


def chart_rows(
    page: Page,
    results: Mapping[str, DataFrame],
    sort_order_df: DataFrame,
    source_chart_df: DataFrame | None = None,
) -> DataFrame:
    """Build a page's chart rows for all valid selections, including display columns.

    Pie slices get a ``rounded`` count and a ``share``. Stacked bars get their category's
    ``median_order``, which is the same for every selection. Pass ``source_chart_df`` to reuse
    existing rows for the page's source chart instead of recomputing them.
    """
    if source_chart_df is None:
        source_chart_df = _source_rows(page, results, sort_order_df)
    return source_chart_df.union(_linked_rows(page, results, sort_order_df))


def _current_source_rows(
    page: Page, saved_forecast: SavedForecast, published: TableFolder
) -> DataFrame | None:
    """Return the published source chart rows, or None if they are missing, unversioned or stale."""
    table_name = f"{page.name}_page"
    version = saved_forecast.editions.get(page.source)
    if (
        version
        and table_name in published
        and version in published.properties(table_name).get("made_from", [])
    ):
        return published.read(table_name).filter(F.col("dataset") == page.source)
    return None


def _source_rows(
    page: Page, results: Mapping[str, DataFrame], sort_order_df: DataFrame
) -> DataFrame:
    """Build the source chart's rows. The source defines the valid keys, so needs no link filter."""
    chart_df = _with_bar_order(
        RESULTS_BY_NAME[page.source], results[page.source], sort_order_df
    )
    return _format_chart_rows(page, chart_df.filter(is_complete_key(page.link.key)))


def _linked_rows(
    page: Page, results: Mapping[str, DataFrame], sort_order_df: DataFrame
) -> DataFrame:
    """Build rows for the page's other charts, keeping only link keys present in the source."""
    linked_specs = (spec for spec in page.results if spec.name != page.source)
    charts_df = union_all(
        _with_bar_order(spec, results[spec.name], sort_order_df)
        for spec in linked_specs
    )
    return _format_chart_rows(
        page, linked_filter(charts_df, results[page.source], page.link.key)
    )


def _with_bar_order(
    spec: ResultSpec, table: DataFrame, sort_order_df: DataFrame
) -> DataFrame:
    """Convert a result to chart values, joining the category sort order for stacked bars.

    Other chart types skip the join, so their rows keep the saved link key order.
    """
    if spec not in STACKED_BARS:
        return _to_chart_values(spec, table)
    category_column = find_category_column(table)
    chart_order_df = sort_order_df.filter(F.col("dataset") == spec.name).select(
        F.col("category").alias(category_column), "median_value", "median_order"
    )
    if spec.link == REGION_LINK:
        # Safe to broadcast: the code lists bound category cardinality here, unlike on other pages.
        return _to_chart_values(
            spec,
            null_safe_join(
                table, F.broadcast(chart_order_df), [category_column], "left"
            ),
        )
    joined_df = join_lookup(table, chart_order_df, [category_column])
    return _to_chart_values(
        spec, joined_df.sortWithinPartitions(*spec.link.key, "position")
    )


def _format_chart_rows(page: Page, rows: DataFrame) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in (_VALUE_COLUMN_TYPES | _DISPLAY_COLUMN_TYPES).items()
        if name not in rows.columns
    }
    aligned_df = _with_page_columns(page, rows).withColumns(missing_columns)
    return aligned_df.select(
        *_KEY_COLUMNS,
        *_VALUE_COLUMN_TYPES,
        *_DISPLAY_COLUMN_TYPES,
        _caption().alias("caption"),
    )


def show_selection(
    saved_forecast: SavedForecast,
    area: str | None = None,
    broad: str | None = None,
    teer: str | None = None,
) -> DataFrame:
    """Return the rows of all three pages for one selection, using defaults for omitted filters.

    Nothing is recomputed or written. A page is empty if its source has no row for the selection.
    """
    requested_choices = {"area": area, "broad": broad, "teer": teer}
    choices = {"area": TOTAL_AREA, **saved_forecast.default_labels}
    choices |= {
        name: choice for name, choice in requested_choices.items() if choice is not None
    }
    pages_df = union_all(
        _filter_page_rows(
            page,
            saved_forecast.results,
            {name: choices[name] for name in page.link.key},
        )
        for page in PAGES
    )
    return pages_df.select(
        "dataset",
        "position",
        "page",
        *requested_choices,
        "category",
        *_VALUE_COLUMN_TYPES,
        _caption().alias("caption"),
    )


def _filter_page_rows(
    page: Page,
    results: Mapping[str, DataFrame],
    choices: Mapping[str, str | None] | None = None,
) -> DataFrame:
    combined_df = union_all(
        _to_chart_values(spec, results[spec.name]) for spec in page.results
    )
    return _with_page_columns(
        page, linked_filter(combined_df, results[page.source], page.link.key, choices)
    )


def _with_page_columns(page: Page, rows: DataFrame) -> DataFrame:
    non_key_levels = (
        level for level in CODE_DIGIT_POSITIONS if level not in page.link.key
    )
    null_columns = dict.fromkeys(non_key_levels, F.lit(None).cast("string"))
    return rows.withColumns({"page": F.lit(page.name), **null_columns})


def _to_chart_values(spec: ResultSpec, table: DataFrame) -> DataFrame:
    return (with_pie_shares(table, ["area"]) if spec in PIES else table).selectExpr(
        f"'{spec.name}' AS dataset",
        f"'{spec.chart}' AS chart",
        f"{find_category_column(table) or 'component'} AS category",
        "*",
    )


def _median_orders(results: Mapping[str, DataFrame]) -> DataFrame:
    bars_df = union_all(
        _to_chart_values(spec, results[spec.name]) for spec in STACKED_BARS
    )
    sort_order_df = order_categories(bars_df, "category", "value", chart=["dataset"])
    return sort_order_df.withColumnRenamed("ordinal", "median_order")


def _caption() -> Column:
    """Build the tooltip expression for each chart type.

    The employment pie has no tooltip, and the openings pie's tooltip has no heading.
    """
    chart = F.col("chart")
    return (
        F.when(chart == "openings_pie", component_caption(F.lit("")))
        .when(chart == "openings", component_caption("category"))
        .when(
            chart == "employment",
            format_measure_tooltip("category", "value", format_count("value")),
        )
        .when(
            chart == "growth",
            format_measure_tooltip("category", "value", format_percent("value")),
        )
    )


def _filter_options(results: Mapping[str, DataFrame]) -> DataFrame:
    choice_keys_df = union_all(
        keys_by_choice(results[page.source], page.link.key, page.link.key).withColumn(
            "page", F.lit(page.name)
        )
        for page in PAGES
    )
    return number_choices(choice_keys_df, ["page", "control"])


def _filter_defaults(
    spark: SparkSession, choices: Mapping[str, str | None]
) -> DataFrame:
    """Return one row per filter with its default, which is null if the lookup lacks that code."""
    default_rows = [
        (page.name, name, choices[name]) for page in PAGES for name in page.link.key
    ]
    columns = [pa.array(values, pa.string()) for values in zip(*default_rows)]
    return spark.createDataFrame(pa.table(columns, ["page", "control", "choice"]))


def _published_rows(
    spark: SparkSession, folder: str, output: str | None, default_area: str
) -> DataFrame:
    published = TableFolder(spark, output)
    with scratch_scope(spark):
        results_folder = save_results(Forecast.read(spark, folder), TableFolder(spark))
        publish_pages(SavedForecast.open(results_folder), published, default_area)
    return union_all(read_page(published, page) for page in PAGES)


def build_dashboard_pages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    default_area: str = TOTAL_AREA,
) -> DataFrame:
    """Preprocess, then publish the dashboard; return each chart row's value and tooltip."""
    return _published_rows(spark, folder, output, default_area).select(
        *_KEY_COLUMNS, "value", "caption"
    )


def publish_stacks_and_pies(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    default_area: str = TOTAL_AREA,
) -> DataFrame:
    """Preprocess, then publish the dashboard; return the stacked bar and pie chart rows."""
    published_df = _published_rows(spark, folder, output, default_area)
    is_stacked_bar_or_pie = F.col("dataset").isin(
        [spec.name for spec in STACKED_BARS + PIES]
    )
    return published_df.filter(is_stacked_bar_or_pie).select(
        *_KEY_COLUMNS, *_VALUE_COLUMN_TYPES, *_DISPLAY_COLUMN_TYPES
    )


def show_saved_selection(
    spark: SparkSession, folder: str, output: str | None = None, **selection: str
) -> DataFrame:
    """Preprocess into ``output``, then run :func:`show_selection` using only the saved results."""
    results_folder = save_results(
        Forecast.read(spark, folder), TableFolder(spark, output)
    )
    return show_selection(
        SavedForecast.open(TableFolder(spark, results_folder.path)), **selection
    )
