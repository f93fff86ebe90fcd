"""The three dashboard pages, each a set of result tables filtered by a shared selection."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.operators.linked import linked_filter
from workhorizon.operators.reshape import union_all
from workhorizon.plans.forecast.build import build_results
from workhorizon.plans.forecast.inputs import SHEET_COLUMNS, TOTAL_AREA, Forecast
from workhorizon.plans.forecast.results import (
    DRILLDOWN_LINK,
    INDUSTRY_LINK,
    REGION_LINK,
    RESULTS,
    FilterLink,
    ResultSpec,
    find_category_column,
    get_required_inputs,
)

# Default broad group and TEER codes for the drill-down page.
DEFAULT_CODES = {"broad": "6", "teer": "5"}


@dataclass(frozen=True)
class Page:
    """A dashboard page for one link group. Filter options come from the ``source`` result."""

    name: str
    link: FilterLink
    source: str
    labels: tuple[str, ...] = ("category",)

    @property
    def results(self) -> list[ResultSpec]:
        return [spec for spec in RESULTS if spec.link == self.link]


REGION_PAGE = Page("region", REGION_LINK, "openings_by_region")
OCCUPATION_PAGE = Page(
    "occupation",
    DRILLDOWN_LINK,
    "openings_by_occupation",
    labels=("noc", "description"),
)
INDUSTRY_PAGE = Page("industry", INDUSTRY_LINK, "top_industry_openings")
PAGES = (REGION_PAGE, OCCUPATION_PAGE, INDUSTRY_PAGE)


def default_label(forecast: Forecast, level: str) -> str | None:
    """Return the default broad group or TEER label, or None if its code is not in the lookup."""
    row = (
        forecast[f"noc_{level}"]
        .filter(F.col(f"{level}_num") == DEFAULT_CODES[level])
        .first()
    )
    return row[level] if row else None


def show_page(
    page: Page, results: Mapping[str, DataFrame], **choices: str | None
) -> DataFrame:
    """Union a page's results, tagged by ``dataset``, and filter them to one selection.

    Nothing is recomputed. If the page's source has no row for the selection, every panel is empty.
    """
    combined_df = union_all(
        results[spec.name].selectExpr(
            f"'{spec.name}' AS dataset",
            f"string({find_category_column(results[spec.name]) or 'NULL'}) AS category",
            "*",
        )
        for spec in page.results
    )
    value_columns = ("component", "value", "job_openings", "colour")
    page_df = combined_df.select(
        "dataset", "position", *page.link.key, *page.labels, *value_columns
    )
    return linked_filter(page_df, results[page.source], page.link.key, choices)


def _compute_page(
    page: Page, forecast: Forecast, area: str, **choices: str | None
) -> DataFrame:
    """Compute a page from inputs filtered to ``area``.

    The region page reads occupation employment unfiltered, because its employment pie compares
    the selected area with the rest.
    """
    unfiltered_sheets = ["employment_occupation"] if page == REGION_PAGE else []
    sheets_to_filter = [
        name
        for name in SHEET_COLUMNS
        if name in forecast and name not in unfiltered_sheets
    ]
    results = build_results(forecast.within(area, sheets_to_filter), page.results)
    return show_page(page, results, area=area, **choices)


def region_overview(
    spark: SparkSession, folder: str, area: str = TOTAL_AREA
) -> DataFrame:
    """Compute the region page for an area: two pie charts and nine occupation group charts."""
    forecast = Forecast.read(spark, folder, get_required_inputs(REGION_PAGE.results))
    return _compute_page(REGION_PAGE, forecast, area)


def occupation_drilldown(
    spark: SparkSession,
    folder: str,
    area: str = TOTAL_AREA,
    broad: str | None = None,
    teer: str | None = None,
) -> DataFrame:
    """Compute the occupation page: all three measures for one area, broad group and TEER."""
    forecast = Forecast.read(
        spark, folder, get_required_inputs(OCCUPATION_PAGE.results)
    )
    labels = {
        level: default_label(forecast, level) if label is None else label
        for level, label in (("broad", broad), ("teer", teer))
    }
    return _compute_page(OCCUPATION_PAGE, forecast, area, **labels)


def industry_overview(
    spark: SparkSession, folder: str, area: str = TOTAL_AREA
) -> DataFrame:
    """Compute the industry page: all three measures for an area's sectors and top industries."""
    forecast = Forecast.read(spark, folder, get_required_inputs(INDUSTRY_PAGE.results))
    return _compute_page(INDUSTRY_PAGE, forecast, area)
