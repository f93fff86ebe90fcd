"""Apply an edited industry mapping and report its effect on sector totals."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import run_concurrently, scratch_scope
from workhorizon.functions.aggregates import sum_skip_missing, sum_strict
from workhorizon.operators.joins import join_computed_lookup
from workhorizon.operators.reshape import union_all
from workhorizon.plans.forecast.aliases import NO_ALIASES, Aliases
from workhorizon.plans.forecast.facts import match_industries, source_industry_names
from workhorizon.plans.forecast.inputs import OPENINGS, Forecast
from workhorizon.plans.forecast.preprocess import replace_results
from workhorizon.plans.forecast.results import RESULTS
from workhorizon.sources.folder import TableFolder

MAPPING = "industry_mapping"
MAPPING_DEPENDENT_RESULTS = [result for result in RESULTS if MAPPING in result.inputs]


def apply_edited_mapping(
    forecast: Forecast,
    edited_mapping: DataFrame,
    store: TableFolder,
    aliases: Aliases = NO_ALIASES,
) -> DataFrame:
    """Recompute and overwrite the six stored industry results using an edited mapping.

    Also writes and returns :func:`sector_shifts` relative to the forecast's own mapping.
    All seven tables are updated atomically and other results are unaffected. If the edited mapping
    is missing a column after applying ``aliases``, nothing is written. The operation is idempotent.
    """
    versions = {
        "old": forecast,
        "new": forecast.using(MAPPING, aliases.rename(edited_mapping, MAPPING)),
    }
    with scratch_scope(store.spark), store.transaction():
        matches = run_concurrently(
            lambda version: match_industries(versions[version]), versions
        )
        remapped = replace(versions["new"], matches=matches["new"])
        writes = [
            lambda: replace_results(remapped, MAPPING_DEPENDENT_RESULTS, store),
            lambda: store.replace("sector_shifts", sector_shifts(forecast, **matches)),
        ]
        run_concurrently(lambda write: write(), writes)
    return store.read("sector_shifts")


def sector_shifts(forecast: Forecast, old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare sector employment and openings per area between two :func:`match_industries` outputs.

    An industry counts in a sector once per matching name, or once in the null sector if unmatched.
    ``gained`` and ``lost`` sum the amounts from increased and decreased match counts, so they show
    industries moving between sectors even when the total is unchanged.
    """
    source_names = source_industry_names(forecast).distinct()
    is_new, amount = F.col("is_new"), F.col("amount")
    match_counts = (
        union_all(
            source_names.join(matches, "source_industry", "left").withColumn(
                "is_new", F.lit(flag)
            )
            for matches, flag in ((old, False), (new, True))
        )
        .groupBy("source_industry", "aggregate_industry")
        .agg(F.count_if(~is_new).alias("before"), F.count_if(is_new).alias("after"))
    )
    old_count = F.col("before")
    new_count = F.col("after")
    weights = {
        "old_value": old_count,
        "gained": F.greatest(new_count - old_count, F.lit(0)),
        "lost": F.greatest(old_count - new_count, F.lit(0)),
        "new_value": new_count,
    }
    return (
        join_computed_lookup(
            _aggregate_industry_measures(forecast),
            match_counts,
            ["source_industry"],
            "inner",
        )
        .groupBy("measure", "area", "aggregate_industry")
        .agg(*(F.sum(amount * weight).alias(name) for name, weight in weights.items()))
    )


def _aggregate_industry_measures(forecast: Forecast) -> DataFrame:
    """Return the total ``amount`` per source industry, area and ``measure``.

    The openings total is 0 if any year's value is missing.
    """
    openings = forecast["demand_industry"].filter(F.col("variable") == OPENINGS)
    measures = {
        "employment": (forecast["employment_industry"], sum_skip_missing("base_value")),
        "job_openings": (openings, F.zeroifnull(sum_strict("total"))),
    }
    return union_all(
        df.groupBy(F.col("industry").alias("source_industry"), "area")
        .agg(total.alias("amount"))
        .withColumn("measure", F.lit(measure))
        for measure, (df, total) in measures.items()
    )
