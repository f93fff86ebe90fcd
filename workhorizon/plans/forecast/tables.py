"""Entry points that compute each of the twenty results, reading only the inputs it needs."""

from pyspark.sql import DataFrame, SparkSession

from workhorizon.plans.forecast.build import build_results
from workhorizon.plans.forecast.inputs import Forecast
from workhorizon.plans.forecast.results import RESULTS_BY_NAME


def compute_result_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Compute the named result from the input tables in ``folder``."""
    result = RESULTS_BY_NAME[name]
    return build_results(Forecast.read(spark, folder, result.inputs), [result])[name]


def openings_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return total job openings per area, where positive, split into expansion and replacement."""
    return compute_result_table(spark, folder, "openings_by_region")


def employment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return base-year employment for each area and for the rest of the total area."""
    return compute_result_table(spark, folder, "employment_share")


def openings_by_broad(spark: SparkSession, folder: str) -> DataFrame:
    """Return total job openings per area and broad occupation group, by component."""
    return compute_result_table(spark, folder, "openings_by_broad")


def employment_by_broad(spark: SparkSession, folder: str) -> DataFrame:
    """Return base-year employment per area and broad occupation group."""
    return compute_result_table(spark, folder, "employment_by_broad")


def growth_by_broad(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual growth in total employment per area and broad occupation group."""
    return compute_result_table(spark, folder, "growth_by_broad")


def openings_by_teer(spark: SparkSession, folder: str) -> DataFrame:
    """Return total job openings per area and training tier, by component."""
    return compute_result_table(spark, folder, "openings_by_teer")


def employment_by_teer(spark: SparkSession, folder: str) -> DataFrame:
    """Return base-year employment per area and training tier."""
    return compute_result_table(spark, folder, "employment_by_teer")


def growth_by_teer(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual growth in total employment per area and training tier."""
    return compute_result_table(spark, folder, "growth_by_teer")


def openings_by_two_digit(spark: SparkSession, folder: str) -> DataFrame:
    """Return total job openings per area, broad group and training tier, by component."""
    return compute_result_table(spark, folder, "openings_by_two_digit")


def employment_by_two_digit(spark: SparkSession, folder: str) -> DataFrame:
    """Return base-year employment per area, broad group and training tier."""
    return compute_result_table(spark, folder, "employment_by_two_digit")


def growth_by_two_digit(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual growth in total employment per area, broad group and training tier."""
    return compute_result_table(spark, folder, "growth_by_two_digit")


def openings_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Return total job openings per area and occupation, where positive, by component."""
    return compute_result_table(spark, folder, "openings_by_occupation")


def employment_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Return sheet rows with positive base-year employment, classified and in chart order."""
    return compute_result_table(spark, folder, "employment_by_occupation")


def growth_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual employment growth per area and occupation, including undefined rates."""
    return compute_result_table(spark, folder, "growth_by_occupation")


def openings_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Return total job openings per area and sector, by component."""
    return compute_result_table(spark, folder, "openings_by_sector")


def employment_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Return base-year employment per area and sector."""
    return compute_result_table(spark, folder, "employment_by_sector")


def growth_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual growth in total employment per area and sector."""
    return compute_result_table(spark, folder, "growth_by_sector")


def top_industry_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's top 50 industries by job openings, including ties, split by component."""
    return compute_result_table(spark, folder, "top_industry_openings")


def top_industry_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's top 50 industries by base-year employment, including ties."""
    return compute_result_table(spark, folder, "top_industry_employment")


def top_industry_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's 50 fastest-growing industries, including ties."""
    return compute_result_table(spark, folder, "top_industry_growth")
