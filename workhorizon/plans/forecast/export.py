"""Export the results as twenty-tab workbooks, either one per area or one for all areas."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import materialize, scratch_scope
from workhorizon.operators.joins import join_computed_lookup
from workhorizon.operators.ranking import number_rows, with_exclusive_prefix_sum
from workhorizon.plans.forecast.inputs import Forecast
from workhorizon.plans.forecast.preprocess import save_results
from workhorizon.plans.forecast.results import RESULTS
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.workbook_set import WorkbookSet
from workhorizon.sources.workbook_sink import (
    DATA_ROWS_PER_TAB,
    compute_workbook_totals,
    write_workbooks,
)

TAB_COLUMNS = {result.tab: result.columns.split() for result in RESULTS}

# Leading sort keys for the tabs that compare areas in the all-areas workbook.
CROSS_AREA_SORT_KEYS = {
    "job_openings_pie": ("component",),
    "employment_broad": ("value", "broad"),
    "cagr_broad": ("value", "broad"),
    "employment_teer": ("value", "teer"),
    "cagr_teer": ("value", "teer"),
}


def rows_by_tab(result_store: TableFolder, version: int | None = None) -> DataFrame:
    """Read all saved results into one DataFrame, tagging each row with its workbook ``tab``."""
    tab_names = {result.saved_as: result.tab for result in RESULTS}
    stacked_df = result_store.read_stacked(tab_names, version).withColumnRenamed(
        "table_name", "tab"
    )
    # Use a map lookup: chained comparisons would each re-extract the table name from the file path.
    tab_lookup = F.map_from_arrays(
        F.lit(list(tab_names)), F.lit(list(tab_names.values()))
    )
    return stacked_df.withColumn("tab", tab_lookup[F.col("tab")])


def export_by_area(
    rows: DataFrame, books: WorkbookSet, rows_per_tab: int = DATA_ROWS_PER_TAB
) -> None:
    """Overwrite ``books`` with one workbook per non-null area in the :func:`rows_by_tab` output."""
    write = partial(
        write_workbooks,
        rows,
        TAB_COLUMNS,
        "area",
        "position",
        rows_per_tab=rows_per_tab,
    )
    books.replace(write)


def export_all_areas(
    rows: DataFrame, books: WorkbookSet, rows_per_tab: int = DATA_ROWS_PER_TAB
) -> str:
    """Overwrite ``books`` with one workbook of the :func:`rows_by_tab` output and return its path.

    Rows are ordered by area (nulls last), then position. Empty input produces only headers.
    """
    books.replace(
        lambda folder: write_workbooks(
            with_line_numbers(rows), TAB_COLUMNS, None, "line", folder, rows_per_tab
        )
    )
    return books.files().filter("part = 1").first().path


def with_line_numbers(rows: DataFrame) -> DataFrame:
    """Add ``line``, the 1-based row number within each tab of the all-areas workbook.

    ``position`` already numbers the rows within an area, so most tabs avoid a sort by offsetting
    it by the row count of all preceding areas. Tabs with gaps in ``position`` fall back to a sort.
    """
    keys = ["tab", "area"]
    position = F.col("position")
    row_count = F.count("*")
    is_gapless = (F.max(position) == row_count) & (
        2 * F.sum(position) == row_count * (row_count + 1)
    )
    area_stats_df = materialize(
        rows.groupBy(*keys).agg(row_count.alias("size"), is_gapless.alias("gapless"))
    )
    tabs_with_gaps = (
        area_stats_df.filter("gapless IS NOT TRUE").select("tab").distinct().collect()
    )
    needs_sort = F.col("tab").isin(
        *CROSS_AREA_SORT_KEYS, *(row.tab for row in tabs_with_gaps)
    )
    offsets_df = with_exclusive_prefix_sum(
        area_stats_df.filter(~needs_sort), ["tab"], ["area"], "size", "line"
    )
    joined_df = join_computed_lookup(
        rows.filter(~needs_sort), offsets_df.select(*keys, "line"), keys
    )
    sorted_df = materialize(_number_sorted_lines(materialize(rows.filter(needs_sort))))
    return joined_df.withColumn("line", F.col("line") + position).unionByName(sorted_df)


def _number_sorted_lines(rows: DataFrame) -> DataFrame:
    def build_sort_key(name: str) -> Column:
        tabs = [tab for tab, names in CROSS_AREA_SORT_KEYS.items() if name in names]
        return F.when(F.col("tab").isin(tabs), F.col(name))

    sort_columns = dict.fromkeys(
        name for names in CROSS_AREA_SORT_KEYS.values() for name in names
    )
    sort_keys = {f"by_{name}": build_sort_key(name) for name in sort_columns}
    numbered_df = number_rows(
        rows.withColumns(sort_keys), ["tab"], [*sort_keys, "area", "position"], "line"
    )
    return numbered_df.drop(*sort_keys)


def summarize_workbooks(books: WorkbookSet) -> DataFrame:
    """Read back each area's workbooks and return the row count and value sum per tab."""
    return (
        compute_workbook_totals(books.files(), "value")
        .groupBy(
            "area",
            F.col("tab").alias("sheet"),
            F.col("tab_number").alias("sheet_number"),
        )
        .agg(F.sum("row_count").alias("row_count"), F.sum("total").alias("value_sum"))
    )


def export_area_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the twenty results as one workbook per area and summarize the written files."""
    books = WorkbookSet(spark, output)
    with scratch_scope(spark):
        result_store = save_results(Forecast.read(spark, folder), TableFolder(spark))
        export_by_area(rows_by_tab(result_store), books)
    return summarize_workbooks(books)
