"""Run the jobs that write something from the command line."""

import argparse
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from workhorizon.plans.dashboard.publish import publish_pages, show_selection
from workhorizon.plans.dashboard.saved import SavedForecast
from workhorizon.plans.forecast.aliases import NO_ALIASES, Aliases
from workhorizon.plans.forecast.export import (
    export_all_areas,
    export_by_area,
    rows_by_tab,
)
from workhorizon.plans.forecast.inputs import INPUT_COLUMNS, TOTAL_AREA, Forecast
from workhorizon.plans.forecast.passed_on import import_workbook, read_imported_sheets
from workhorizon.plans.forecast.preprocess import describe_catalog, save_results
from workhorizon.plans.forecast.results import get_required_inputs
from workhorizon.plans.history.store import build_forecast_history
from workhorizon.plans.industries.remap import (
    MAPPING_DEPENDENT_RESULTS,
    MAPPING,
    apply_edited_mapping,
)
from workhorizon.plans.releases.downloads import read_release_files, scan_downloads
from workhorizon.plans.releases.preprocess import (
    release_filter,
    process_releases,
    read_rejected_releases,
)
from workhorizon.plans.revisions.feed import FEED_TABLE
from workhorizon.plans.revisions.merge import NUM_BATCHES, merge_employment_revisions
from workhorizon.plans.revisions.refresh import refresh_growth_after_revisions
from workhorizon.plans.revisions.republish import REVISED_RESULTS, republish
from workhorizon.session import build_session
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.lookups import read_lookup_csv
from workhorizon.sources.tables import InputError, read_table
from workhorizon.sources.workbook_set import INDEX_FILE, WorkbookSet
from workhorizon.streaming.releases import (
    stream_release_readiness,
    stream_workbook_landing,
)
from workhorizon.streaming.revisions import (
    stream_latest_cells,
    stream_revision_activity,
)
from workhorizon.streaming.sheets import (
    stream_openings_by_broad,
    stream_sector_employment,
)

STREAMS = {
    "latest-cells": stream_latest_cells,
    "revision-activity": stream_revision_activity,
    "openings-by-broad": stream_openings_by_broad,
    "sector-employment": stream_sector_employment,
    "workbook-landing": stream_workbook_landing,
    "release-readiness": stream_release_readiness,
}


def preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn the seven input tables into the twenty saved results."""
    saved = save_results(
        _read_forecast(spark, options, INPUT_COLUMNS),
        TableFolder(spark, options.output),
    )
    describe_catalog(saved).orderBy("table_name").show(truncate=False)


def releases(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take every valid release from raw files to saved results and a workbook."""
    read = scan_downloads if options.downloads else read_release_files
    saved = TableFolder(spark, options.output)
    process_releases(read(spark, options.input), saved, options.wave)
    saved.read("releases").groupBy("status").count().show()
    read_rejected_releases(saved).show(truncate=False)


def dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish chart rows and filter options from saved results."""
    saved = SavedForecast.open(TableFolder(spark, options.input), options.release)
    published = publish_pages(
        saved, TableFolder(spark, options.output), options.default_area
    )
    print(f"published {', '.join(published)} in {published.path}")


def show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the three pages for one selection from saved results, as a JSON object per bar."""
    saved = SavedForecast.open(TableFolder(spark, options.input), options.release)
    rows = show_selection(saved, options.area, options.broad, options.teer)
    lines = rows.orderBy("page", "dataset", "position").select(F.to_json(F.struct("*")))
    for (line,) in lines.toLocalIterator():
        print(line)


def history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the valid releases that it lacks to the stored history of every figure."""
    build_forecast_history(spark, options.input, options.output)


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write saved results as one workbook per area, or as one for all areas."""
    saved = TableFolder(spark, options.input)
    books = WorkbookSet(spark, options.output)
    write = export_all_areas if options.all_areas else export_by_area
    write(rows_by_tab(saved).filter(_forecast_filter(saved, options.release)), books)
    print(f"the workbooks are listed in {books.path}/{INDEX_FILE}")


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save every sheet of a workbook as a typed table."""
    loaded = import_workbook(spark, options.input, options.output)
    for sheet, table in read_imported_sheets(loaded).items():
        print(f"{sheet}: {table.schema.toDDL()}")


def remap(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the saved industry results from an edited mapping; show the largest shifts."""
    forecast = _read_forecast(
        spark, options, get_required_inputs(MAPPING_DEPENDENT_RESULTS)
    )
    path = options.mapping
    own_names = (options.name_column, options.sector_column)
    edited = (
        read_lookup_csv(spark, path)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    aliases = Aliases(
        columns={
            own: name for own, name in zip(own_names, INPUT_COLUMNS[MAPPING]) if own
        }
    )
    shifts = apply_edited_mapping(
        forecast, edited, TableFolder(spark, options.output), aliases
    )
    turnover = F.abs("gained") + F.abs("lost")
    shifts.filter(turnover > 0).orderBy(turnover.desc()).show(truncate=False)


def correct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Carry the feed of corrections through to saved results and published pages."""
    forecast = _read_forecast(spark, options, get_required_inputs(REVISED_RESULTS))
    feed = read_table(spark, options.input, FEED_TABLE)
    saved = TableFolder(spark, options.output)
    published = TableFolder(spark, options.pages)
    moved = republish(forecast, feed, saved, published, options.default_area)
    moved.groupBy("dataset", "change").count().orderBy("dataset", "change").show(
        99, truncate=False
    )


def revise(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the feed of corrections to the stored employment and growth tables."""
    merge_employment_revisions(spark, options.input, options.output, options.batches)
    refresh_growth_after_revisions(spark, options.input, options.output)


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a stream until it has caught up, or for good if given an interval."""
    STREAMS[options.stream](spark, options.input, options.output, options.interval)


def _read_forecast(
    spark: SparkSession, options: argparse.Namespace, names: Iterable[str]
) -> Forecast:
    aliases = Aliases.read(spark, options.aliases) if options.aliases else NO_ALIASES
    return Forecast.read(spark, options.input, names, aliases)


def _forecast_filter(saved: TableFolder, release: int) -> Column:
    """A folder holds the results of either one forecast or many releases."""
    return release_filter(saved, release) if "releases" in saved else F.lit(True)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("workhorizon", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        job: Callable[[SparkSession, argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "input", help=f"the {'workbook' if job is load else 'folder'} to read"
        )
        if job is not show:
            command.add_argument("output", help="the folder to write")
        command.set_defaults(job=job)
        return command

    preprocessing = add(preprocess)
    remapping = add(remap)
    correcting = add(correct)
    for command in (preprocessing, remapping, correcting):
        command.add_argument(
            "--aliases", help="a JSON file of other table and column names"
        )
    remapping.add_argument("mapping", help="the edited mapping, as CSV or Parquet")
    remapping.add_argument("--name-column", help="its column of industry names")
    remapping.add_argument("--sector-column", help="its column of sectors")
    correcting.add_argument("pages", help="the folder of the published pages")
    releasing = add(releases)
    releasing.add_argument(
        "--downloads",
        action="store_true",
        help="read plain files, not the release_files table",
    )
    releasing.add_argument(
        "--wave",
        type=int,
        help="releases to publish at a time; by default it suits the backlog",
    )
    publishing = add(dashboard)
    showing = add(show)
    exporting = add(export)
    for command in (publishing, correcting):
        command.add_argument(
            "--default-area", default=TOTAL_AREA, help="the area pages open on"
        )
    exporting.add_argument(
        "--all-areas", action="store_true", help="one workbook for all areas"
    )
    add(load)
    for control in ("area", "broad", "teer"):
        showing.add_argument(
            f"--{control}", help="the label to choose instead of the default"
        )
    for command in (publishing, showing, exporting):
        command.add_argument(
            "--release", type=int, default=0, help="if the input holds releases"
        )
    add(history)
    add(revise).add_argument(
        "--batches", type=int, default=NUM_BATCHES, help="steps to merge in"
    )
    following = add(follow)
    following.add_argument("--stream", required=True, choices=STREAMS)
    following.add_argument(
        "--interval", help='the time between batches, such as "1 minute"'
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    try:
        options.job(build_session(), options)
    except InputError as error:
        sys.exit(f"workhorizon: {error}")
