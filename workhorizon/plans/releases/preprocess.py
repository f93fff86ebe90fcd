"""End-to-end processing of multiple releases, from raw files to result tables and workbooks.

There is no loop over releases. Each forecast is keyed by ``release_id``, so the joins and
aggregations used for a single forecast process all releases together.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import (
    estimate_input_bytes,
    materialize,
    run_concurrently,
    scratch_scope,
    shuffle_partitions,
    get_max_partition_bytes,
)
from workhorizon.functions.text import spell_ampersands
from workhorizon.operators.ranking import balanced_range_filters, number_small_groups
from workhorizon.plans.forecast.build import in_chart_order, map_results
from workhorizon.plans.forecast.export import TAB_COLUMNS, rows_by_tab
from workhorizon.plans.forecast.facts import CODE_LISTS, code_labels, labels_by_code
from workhorizon.plans.forecast.inputs import LOOKUP_COLUMNS, Forecast
from workhorizon.plans.forecast.preprocess import CODE_LABELS, compute_control_totals
from workhorizon.plans.forecast.results import RESULTS_BY_NAME, RESULTS, ResultSpec
from workhorizon.plans.releases.downloads import (
    LOOKUP_FILES,
    WORKBOOK_FILES,
    select_release_files,
    decode_lookups,
    decode_workbooks,
    get_latest_file_ids,
    read_release_files,
)
from workhorizon.plans.releases.validate import compute_release_status
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import InputError
from workhorizon.sources.workbook_sink import write_workbooks

# An interruption loses at most one batch. Each batch costs about 40 Spark actions, plus a full scan
# unless the files are stored in release order, so the batch count is capped for large backlogs.
RELEASES_PER_BATCH = 500
MAX_BATCHES = 4
# Reprocessing a release creates a new edition; only the edition recorded in ``releases`` is read.
CURRENT_EDITIONS = ("releases", ("release_id", "edition"))


def process_releases(
    files: DataFrame, store: TableFolder, releases_per_batch: int | None = None
) -> TableFolder:
    """Incrementally process the received files into the output folder.

    Writes the twenty result tables, ``workbooks`` with the path of each release's spreadsheet,
    and ``releases`` with each validation status and reason. Releases are processed in batches of
    consecutive ids (see :func:`count_batches`), and each batch is committed atomically. A
    restart skips releases whose latest files have already been processed.
    """
    with scratch_scope(store.spark):
        pending = get_latest_file_ids(files)
        if "releases" in store:
            pending = pending.join(
                store.read("releases"), ["release_id", "file_ids"], "left_anti"
            )
        pending = materialize(pending)
        num_batches = count_batches(pending.count(), releases_per_batch)
        for batch_filter in (
            balanced_range_filters(pending, "release_id", num_batches)
            if num_batches or not store.version
            else []
        ):
            with scratch_scope(store.spark), store.transaction():
                releases = pending.filter(batch_filter)
                batch_files = select_release_files(files.filter(batch_filter), releases)
                _process_batch(
                    releases, _repartition_batch_files(batch_files, num_batches), store
                )
    return store


def count_batches(num_releases: int, releases_per_batch: int | None = None) -> int:
    """Return the batch count; by default, use ``RELEASES_PER_BATCH`` and cap at ``MAX_BATCHES``."""
    if releases_per_batch is None:
        return min(math.ceil(num_releases / RELEASES_PER_BATCH), MAX_BATCHES)
    return math.ceil(num_releases / releases_per_batch)


def _repartition_batch_files(files: DataFrame, num_batches: int) -> DataFrame:
    """Repartition a batch's files so decoding uses all cores, even if they share an input split."""
    spark = files.sparkSession
    num_splits = (
        estimate_input_bytes(files)
        // get_max_partition_bytes(spark)
        // max(num_batches, 1)
    )
    num_cores = spark.sparkContext.defaultParallelism
    return files.repartition(
        max(num_cores, min(num_splits, shuffle_partitions(spark))), "file_id"
    )


def _process_batch(releases: DataFrame, files: DataFrame, store: TableFolder) -> None:
    readers = [
        lambda: decode_workbooks(files),
        lambda: materialize(decode_lookups(files)),
    ]
    sheet_rows, lookup_records = run_concurrently(
        lambda reader: reader(), readers
    ).values()
    edition = F.lit(store.version).alias("edition")
    statuses = compute_release_status(releases, sheet_rows, lookup_records).join(
        releases, "release_id"
    )
    statuses = store.upsert("releases", statuses.select("*", edition), ["release_id"])
    valid_releases = statuses.filter(F.col("status") == "ok").select("release_id")
    forecast = build_forecast(
        sheet_rows.join(valid_releases, "release_id", "left_semi"),
        lookup_records.join(valid_releases, "release_id", "left_semi"),
    )

    def save_result(result: ResultSpec, df: DataFrame) -> DataFrame:
        table = in_chart_order(result, df, forecast.scope).select("*", edition)
        return store.append(
            result.saved_as, table, CURRENT_EDITIONS, **result.link.properties()
        )

    map_results(forecast, RESULTS, save_result)
    store.append(
        CODE_LABELS, code_labels(forecast).select("*", edition), CURRENT_EDITIONS
    )
    new_rows = rows_by_tab(store, store.version)
    numbered_rows = number_small_groups(
        new_rows, ["release_id", "tab"], ["area", "position"], "line"
    )
    part = store.new_part("xlsx")
    written_files = write_workbooks(
        numbered_rows, TAB_COLUMNS, "release_id", "line", f"{store.path}/{part}"
    )
    path = F.concat(F.lit(f"{part}/"), "file_name").alias("path")
    workbook_paths = written_files.select("release_id", "part", path, edition)
    store.append("workbooks", workbook_paths, CURRENT_EDITIONS, lists_files=True)


def build_forecast(sheet_rows: DataFrame, lookup_records: DataFrame) -> Forecast:
    """Build one forecast from decoded files, with years and lookups scoped to each release."""
    sheets = sheet_rows.filter(F.col("sheet_row").isNotNull()).withColumns(
        {
            "area": spell_ampersands("geographic_area"),
            "total": F.aggregate("values", F.lit(0.0), lambda acc, value: acc + value),
            "base_year": F.array_min("years"),
            "span": F.array_max("years") - F.array_min("years"),
            "base_value": F.get("values", 0),
            "final_value": F.try_element_at("values", F.lit(-1)),
        }
    )
    tables = {
        name: sheets.filter(F.col("file_name") == file_name)
        for file_name, name in WORKBOOK_FILES.items()
    }
    for file_name, name in LOOKUP_FILES.items():
        entries = lookup_records.filter(
            (F.col("file_name") == file_name) & F.col("code").isNotNull()
        )
        if name in CODE_LISTS:
            first_label = F.min_by("label", "record_number").alias("label")
            entries = entries.groupBy("release_id", "code").agg(first_label)
        entries = entries.select("release_id", "code", "label")
        tables[name] = entries.toDF("release_id", *LOOKUP_COLUMNS[name])
    return Forecast(tables, scope=("release_id",))


def read_rejected_releases(store: TableFolder) -> DataFrame:
    rejected = store.read("releases").filter(F.col("status") != "ok")
    return rejected.select("release_id", "status", "reason")


def read_current_rows(store: TableFolder, name: str) -> DataFrame:
    """Read a result table, or ``workbooks``, for the current edition of every valid release."""
    return store.read(
        RESULTS_BY_NAME[name].saved_as if name in RESULTS_BY_NAME else name
    ).drop("edition")


def read_release_code_labels(
    store: TableFolder, release_id: int
) -> dict[str, dict[str, str]]:
    return labels_by_code(
        store.read(CODE_LABELS).filter(F.col("release_id") == release_id)
    )


def release_filter(store: TableFolder, release_id: int) -> Column:
    """Return a predicate for one valid release, so its results can be read as a single forecast."""
    release = store.read("releases").filter(F.col("release_id") == release_id).first()
    if release is None or release.status != "ok":
        reason = release.reason if release else "it has not been processed"
        raise InputError(f"release {release_id} has no results: {reason}")
    return F.col("release_id") == release_id


def describe_releases(store: TableFolder) -> DataFrame:
    """Return the row count and total of each of the twenty results for every valid release."""
    datasets = F.explode(F.lit([result.name for result in RESULTS])).alias("dataset")
    expected = (
        store.read("releases")
        .filter(F.col("status") == "ok")
        .select("release_id", datasets)
    )
    totals = compute_control_totals(store, "release_id")
    return expected.join(totals, ["release_id", "dataset"], "left").fillna(0)


def preprocess_releases(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    releases_per_batch: int | None = None,
) -> DataFrame:
    """Process each valid release's raw files into twenty saved results and a workbook.

    Output is committed in a few batches, or about every ``releases_per_batch`` releases if
    specified. A restart resumes after the last committed batch.
    """
    files = read_release_files(spark, folder)
    store = TableFolder(spark, output)
    return describe_releases(process_releases(files, store, releases_per_batch))
