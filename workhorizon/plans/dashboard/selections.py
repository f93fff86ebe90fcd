"""Dashboard filter options and batch evaluation of user selections."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import materialize, run_concurrently
from workhorizon.functions.aggregates import sum_finite
from workhorizon.operators.fuzzy import fuzzy_match_keys
from workhorizon.operators.joins import join_lookup
from workhorizon.operators.linked import (
    aggregate_wildcard_selections,
    composite_key,
    is_complete_key,
    keys_by_choice,
)
from workhorizon.operators.ranking import number_rows
from workhorizon.operators.reshape import union_all
from workhorizon.plans.dashboard.pages import (
    DEFAULT_CODES,
    OCCUPATION_PAGE,
    PAGES,
    Page,
    default_label,
)
from workhorizon.plans.forecast.build import map_results
from workhorizon.plans.forecast.facts import (
    CODE_LISTS,
    classify_occupations,
    occupations_with_openings,
)
from workhorizon.plans.forecast.inputs import TOTAL_AREA, Forecast
from workhorizon.plans.forecast.results import DRILLDOWN_LINK, RESULTS
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import read_table, require_columns


def read_selections(spark: SparkSession, folder: str) -> DataFrame:
    """Read user selections without normalizing their values; null means the filter is unset."""
    required_columns = ["selection_id", "page", "geographic_area", "broad", "teer"]
    selections_df = require_columns(
        read_table(spark, folder, "page_selections"),
        "page_selections",
        required_columns,
    )
    return selections_df.select(*required_columns).withColumnRenamed(
        "geographic_area", "area"
    )


def drilldown_source(forecast: Forecast) -> DataFrame:
    """Return the drill-down's source rows: classified occupations with positive openings."""
    return classify_occupations(
        occupations_with_openings(forecast["demand_occupation"]), forecast
    )


def number_choices(
    choice_keys_df: DataFrame, control_columns: Sequence[str] = ("control",)
) -> DataFrame:
    """Number the choices from :func:`keys_by_choice` in sort order and count their link keys."""
    key_counts_df = choice_keys_df.groupBy(*control_columns, "choice").agg(
        F.count("link_key").alias("key_count")
    )
    return number_rows(
        key_counts_df, control_columns, ["choice"], "choice_number"
    ).select(
        *control_columns, "choice", F.col("choice_number").cast("int"), "key_count"
    )


def _panel_totals(page: Page, results: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per link key in the page's source, with each panel's row count and total."""
    key_columns = page.link.key
    totals = F.struct(F.count("*").alias("rows"), sum_finite("value").alias("total"))
    values_df = union_all(
        results[spec.name].selectExpr(
            f"'{spec.name}' AS dataset", *key_columns, "value"
        )
        for spec in page.results
    )
    return (
        values_df.filter(is_complete_key(key_columns))
        .groupBy(*key_columns, "dataset")
        .agg(totals.alias("totals"))
        .groupBy(*key_columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("dataset", "totals"))).alias(
                "panels"
            )
        )
        .filter(F.map_contains_key("panels", page.source))
        .select(
            F.lit(page.name).alias("page"),
            composite_key(key_columns).alias("link_key"),
            "panels",
        )
    )


def summarize_selections(
    selections_df: DataFrame,
    results: Mapping[str, DataFrame],
    defaults: Mapping[str, str | None],
) -> DataFrame:
    """Return each panel's row count and value sum for every selection.

    Panels are pre-aggregated by link key, so each selection costs a single lookup regardless of
    how often it is repeated or how many rows it matches.
    """
    totals_by_page = run_concurrently(
        lambda page: materialize(_panel_totals(page, results)), PAGES
    )
    page_conditions = {page: F.col("page") == page.name for page in PAGES}
    link_key = F.coalesce(
        *(
            F.when(condition, composite_key(page.link.key))
            for page, condition in page_conditions.items()
        )
    )
    datasets = F.coalesce(
        *(
            F.when(condition, F.lit([spec.name for spec in page.results]))
            for page, condition in page_conditions.items()
        )
    )
    selection_keys_df = (
        selections_df.filter(F.col("page").isin([page.name for page in PAGES]))
        .withColumns(
            {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
        )
        .select("selection_id", "page", link_key.alias("link_key"))
    )
    panel = F.try_element_at("panels", "dataset")
    return (
        join_lookup(
            selection_keys_df, union_all(totals_by_page.values()), ["page", "link_key"]
        )
        .withColumn("dataset", F.explode(datasets))
        .select(
            "selection_id",
            "dataset",
            F.zeroifnull(panel["rows"]).alias("row_count"),
            F.zeroifnull(panel["total"]).alias("value_sum"),
        )
    )


def filter_options(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return sorted options for the three drill-down filters; write keys to ``choice_keys``."""
    source_df = drilldown_source(
        Forecast.read(spark, folder, ["demand_occupation", *CODE_LISTS])
    )
    with TableFolder(spark, output).transaction() as output_folder:
        output_folder.replace(
            "choice_keys",
            keys_by_choice(source_df, DRILLDOWN_LINK.key, DRILLDOWN_LINK.key),
        )
    return number_choices(output_folder.read("choice_keys"))


def resolve_page_selections(
    spark: SparkSession, folder: str, default_area: str = TOTAL_AREA
) -> DataFrame:
    """Summarize each panel for every stored selection, using defaults for unset filters."""
    forecast = Forecast.read(spark, folder)
    labels = {level: default_label(forecast, level) for level in DEFAULT_CODES}
    results = map_results(forecast, RESULTS, lambda _, unordered_df: unordered_df)
    defaults = {"area": default_area, **labels}
    return summarize_selections(read_selections(spark, folder), results, defaults)


def intersect_selections(spark: SparkSession, folder: str) -> DataFrame:
    """Count the link keys and occupations matching all filters of each drill-down selection.

    Here an unset filter acts as a wildcard instead of falling back to its default.
    """
    key_columns = DRILLDOWN_LINK.key
    source_df = drilldown_source(
        Forecast.read(spark, folder, ["demand_occupation", *CODE_LISTS])
    )
    match_counts_df = aggregate_wildcard_selections(
        read_selections(spark, folder).filter(F.col("page") == OCCUPATION_PAGE.name),
        source_df.groupBy(*key_columns).agg(F.count("*").alias("occupations")),
        key_columns,
        key_count=F.count("*"),
        series_count=F.sum("occupations"),
    )
    return match_counts_df.select("selection_id", "key_count", "series_count").fillna(0)


def unoffered_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Find labels in stored drill-down selections that are not filter options and match no rows.

    Returns each label's selection count and the closest option within edit distance 2, if any.
    """
    key_columns = DRILLDOWN_LINK.key
    source_df = drilldown_source(
        Forecast.read(spark, folder, ["demand_occupation", *CODE_LISTS])
    )
    selections_df = read_selections(spark, folder).filter(
        F.col("page") == OCCUPATION_PAGE.name
    )
    choices_df = selections_df.unpivot(
        "selection_id", list(key_columns), "control", "choice"
    ).dropna()
    labels_df = materialize(
        union_all([choices_df, keys_by_choice(source_df, key_columns, key_columns)])
        .groupBy("control", "choice")
        .agg(
            F.count("selection_id").alias("selection_count"),
            F.bool_or(F.col("selection_id").isNull()).alias("offered"),
        )
    )
    unmatched_df = labels_df.filter(~F.col("offered")).drop("offered")
    options_df = labels_df.filter("offered").withColumnRenamed("choice", "suggestion")
    suggestions_df = (
        fuzzy_match_keys(
            unmatched_df, options_df, "choice", "suggestion", scope=["control"]
        )
        .groupBy("control", "choice")
        .agg(
            F.min(F.struct("distance", "suggestion"))["suggestion"].alias("suggestion")
        )
    )
    return unmatched_df.join(suggestions_df, ["control", "choice"], "left")
