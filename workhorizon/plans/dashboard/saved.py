"""Load saved results for the dashboard without reading the input sheets or lookup tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from workhorizon.plans.dashboard.pages import DEFAULT_CODES
from workhorizon.plans.forecast.preprocess import (
    CODE_LABELS,
    EDITIONS,
    read_saved_results,
)
from workhorizon.plans.forecast.results import RESULTS
from workhorizon.plans.releases.preprocess import (
    release_filter,
    read_release_code_labels,
)
from workhorizon.sources.folder import TableFolder
from workhorizon.sources.tables import InputError


@dataclass(frozen=True)
class SavedForecast:
    """The twenty result tables by name, and the drill-down's default ``broad`` and ``teer`` labels.

    ``editions`` holds each result's version ID, if it has one. The ID changes on every save.
    """

    results: Mapping[str, DataFrame]
    default_labels: Mapping[str, str | None]
    editions: Mapping[str, str]

    @classmethod
    def open(cls, results_folder: TableFolder, release: int = 0) -> "SavedForecast":
        """Load a saved forecast. ``release`` selects one if the folder holds multiple releases."""
        if missing_tables := [
            spec.saved_as for spec in RESULTS if spec.saved_as not in results_folder
        ]:
            raise InputError(
                f"{results_folder.path} holds no complete results: {missing_tables[0]} is missing"
            )
        results = read_saved_results(results_folder)
        if "releases" in results_folder:
            is_selected_release = release_filter(results_folder, release)
            results = {
                name: df.filter(is_selected_release) for name, df in results.items()
            }
            labels = read_release_code_labels(results_folder, release)
        elif (labels := results_folder.progress.get(CODE_LABELS)) is None:
            raise InputError(
                f"{results_folder.path} has no record of its labels; preprocess it again"
            )
        default_labels = {
            level: labels[level].get(code) for level, code in DEFAULT_CODES.items()
        }
        return cls(
            results, default_labels, dict(results_folder.progress.get(EDITIONS, {}))
        )
