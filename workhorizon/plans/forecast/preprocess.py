"""The preprocessing job and the catalog of its saved results."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import scratch_scope, shuffled_once
from workhorizon.functions.aggregates import is_finite, sum_finite
from workhorizon.operators.linked import composite_key
from workhorizon.plans.forecast.aliases import NO_ALIASES, Aliases
from workhorizon.plans.forecast.build import in_chart_order, map_results
from workhorizon.plans.forecast.facts import code_labels, labels_by_code
from workhorizon.plans.forecast.inputs import Forecast
from workhorizon.plans.forecast.results import REGION_LINK, RESULTS, ResultSpec
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import InputError

CODE_LABELS = "code_labels"
EDITIONS = "editions"


def save_results(forecast: Forecast, result_store: TableFolder) -> TableFolder:
    """Build the facts and all twenty results, and replace all stored tables with those results.

    Each result is saved with its link group and link key, even if empty. The labels of both code
    lists are stored as metadata. The commit is atomic, so readers never see a mix of two runs.
    """
    with scratch_scope(result_store.spark), result_store.transaction(replace_all=True):
        replace_results(forecast, RESULTS, result_store)
        result_store.progress[CODE_LABELS] = labels_by_code(code_labels(forecast))
    return result_store


def replace_results(
    forecast: Forecast, results: Sequence[ResultSpec], result_store: TableFolder
) -> dict[str, DataFrame]:
    """Overwrite the given results and assign each a new edition ID. Call within a transaction."""
    if "releases" in result_store:
        raise InputError(
            f"{result_store.path} holds many releases, not the results of one forecast"
        )
    editions = result_store.progress.setdefault(EDITIONS, {})

    def save_result(result: ResultSpec, df: DataFrame) -> DataFrame:
        editions[result.name] = uuid4().hex
        # Areas of unbounded size are numbered in slices, which scans the input up to three times.
        needs_multiple_scans = result.link != REGION_LINK and not forecast.scope
        with shuffled_once(df) if needs_multiple_scans else nullcontext(df) as input_df:
            result_df = in_chart_order(result, input_df, forecast.scope)
            return result_store.replace(
                result.saved_as, result_df, **result.link.properties()
            )

    return map_results(forecast, results, save_result)


def read_saved_results(result_store: TableFolder) -> dict[str, DataFrame]:
    """Read the twenty saved results, keyed by result name."""
    return {result.name: result_store.read(result.saved_as) for result in RESULTS}


def register_catalog(spark: SparkSession, path: str) -> TableFolder:
    """Register every table in a folder as a temporary view under its saved name."""
    catalog = TableFolder(spark, path)
    if not catalog.version:
        raise InputError(f"nothing has been saved in {catalog.path}")
    for name in catalog:
        catalog.read(name).createOrReplaceTempView(name)
    return catalog


def compute_control_totals(result_store: TableFolder, *keys: str) -> DataFrame:
    """Compute ``row_count`` and ``value_sum`` (finite values only) per ``dataset`` and ``keys``."""
    return (
        result_store.read_stacked(result.saved_as for result in RESULTS)
        .groupBy("table_name", *keys)
        .agg(F.count("*").alias("row_count"), sum_finite("value").alias("value_sum"))
        .replace(
            {result.saved_as: result.name for result in RESULTS}, subset="table_name"
        )
        .withColumnRenamed("table_name", "dataset")
    )


def describe_catalog(catalog: TableFolder) -> DataFrame:
    """Return each linked table's link metadata and its row, distinct key and non-finite counts."""
    link_keys = {
        name: key
        for name in catalog
        if (key := catalog.properties(name).get("link_key"))
    }
    key_exprs = (
        F.when(
            F.col("table_name").isin(
                [name for name in link_keys if link_keys[name] == link_key]
            ),
            composite_key(link_key.split(",")),
        )
        for link_key in sorted(set(link_keys.values()))
    )
    keyed_df = catalog.read_stacked(link_keys).withColumn("key", F.coalesce(*key_exprs))
    counts_df = keyed_df.groupBy("table_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("key").alias("key_count"),
        F.count_if(~is_finite("value")).alias("non_finite_count"),
    )
    links_df = _read_link_metadata(
        catalog, "table_name", {name: name for name in link_keys}
    )
    return links_df.join(counts_df, "table_name", "left").fillna(0)


def _read_link_metadata(
    result_store: TableFolder, column: str, table_labels: Mapping[str, str]
) -> DataFrame:
    """Return one row of link metadata per table in ``table_labels``, with its label in ``column``."""
    links = [
        {column: label, **result_store.properties(name)}
        for name, label in table_labels.items()
    ]
    return result_store.spark.createDataFrame(pa.Table.from_pylist(links))


def preprocess_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    aliases: Aliases = NO_ALIASES,
) -> DataFrame:
    """Build and save the twenty results from the seven inputs, and return control totals per area."""
    result_store = save_results(
        Forecast.read(spark, folder, aliases=aliases), TableFolder(spark, output)
    )
    links_df = _read_link_metadata(
        result_store, "dataset", {result.saved_as: result.name for result in RESULTS}
    )
    totals_df = compute_control_totals(result_store, "area").join(links_df, "dataset")
    return totals_df.select(
        "dataset", "area", "link_group", "link_key", "row_count", "value_sum"
    )


def load_result_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the twenty results, register all saved tables as views and return a catalog summary."""
    result_store = save_results(
        Forecast.read(spark, folder), TableFolder(spark, output)
    )
    return describe_catalog(register_catalog(spark, result_store.path))
