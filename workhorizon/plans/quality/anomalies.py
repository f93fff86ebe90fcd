"""Anomaly detection and ranking for occupation series."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.functions.columns import quoted
from workhorizon.operators.joins import join_computed_lookup
from workhorizon.operators.ranking import number_rows
from workhorizon.operators.reshape import union_all, year_columns
from workhorizon.plans.forecast.facts import (
    CODE_LISTS,
    OCCUPATION_COLUMNS,
    classify_occupations,
)
from workhorizon.plans.forecast.inputs import (
    EXPANSION,
    OCCUPATION_SERIES_KEYS,
    OCCUPATION_SHEETS,
    OPENINGS,
    REPLACEMENT,
    Forecast,
)

DEMAND_FLOWS = {
    "expansion": EXPANSION,
    "replacement": REPLACEMENT,
    "openings": OPENINGS,
}
# Metrics computed for each series, normalized by its workforce.
SIGNALS = (
    "employment_trend",
    "employment_jump",
    "negative_employment",
    *(f"{flow}_{metric}" for flow in DEMAND_FLOWS for metric in ("level", "swing")),
)
# Added to every workforce so that a change of one or two people in a tiny series is not flagged.
SMOOTHING_PERSONS = 20
# Lower bound on the spread, so zero-variance peers don't give small differences infinite scores.
MIN_SPREAD = 0.005
MIN_SCORE = 6.0


def _mean_sql(terms: Sequence[str]) -> str:
    """Build a SQL expression for the row-wise mean of the non-null terms."""
    sum_sql = " + ".join(f"coalesce({term}, 0D)" for term in terms)
    return f"try_divide({sum_sql}, {' + '.join(f'int({term} IS NOT NULL)' for term in terms)})"


def _range_sql(terms: Sequence[str]) -> str:
    array_sql = f"array({', '.join(terms)})"
    return f"array_max({array_sql}) - array_min({array_sql})"


def _median_abs_sql(terms: Sequence[str]) -> str:
    sorted_abs = f"sort_array(array_compact(array({', '.join(f'abs({term})' for term in terms)})))"
    return f"get({sorted_abs}, int((size({sorted_abs}) - 1) / 2))"


def _compute_signals(forecast: Forecast) -> DataFrame:
    """Compute signals per row, then average per series so that duplicates do not inflate them.

    For a series without employment data, the workforce is imputed from its median annual demand,
    so demand spikes are still detected.
    """
    demand, employment = (forecast[name] for name in OCCUPATION_SHEETS)
    demand_cols, employment_cols = (
        list(map(quoted, year_columns(df).values())) for df in (demand, employment)
    )
    yearly_changes = [
        f"({later} - {earlier})" for earlier, later in pairwise(employment_cols)
    ]
    row_signals = [
        employment.selectExpr(
            *OCCUPATION_SERIES_KEYS,
            f"abs({_mean_sql(employment_cols)}) + {SMOOTHING_PERSONS} AS workforce",
            f"{_mean_sql(yearly_changes)} AS employment_trend",
            f"{_range_sql(yearly_changes)} AS employment_jump",
            f"least({', '.join(employment_cols)}, 0D) AS negative_employment",
        ),
        demand.filter(F.col("variable").isin(*DEMAND_FLOWS.values())).selectExpr(
            *OCCUPATION_SERIES_KEYS,
            f"{_median_abs_sql(demand_cols)} AS usual_demand",
            *(
                f"if(variable = '{variable}', {expr}, NULL) AS {flow}_{metric}"
                for flow, variable in DEMAND_FLOWS.items()
                for metric, expr in (
                    ("level", _mean_sql(demand_cols)),
                    ("swing", _range_sql(demand_cols)),
                )
            ),
        ),
    ]
    means = (
        F.avg(name).alias(name) for name in ("workforce", "usual_demand", *SIGNALS)
    )
    series = materialize(
        union_all(row_signals).groupBy(*OCCUPATION_SERIES_KEYS).agg(*means)
    )
    usual_demand = F.col("usual_demand")
    demand_per_worker = series.agg(
        F.percentile_approx(usual_demand / F.col("workforce"), 0.5)
    ).first()[0]
    workforce = F.coalesce(
        "workforce", usual_demand / (demand_per_worker or 1.0) + SMOOTHING_PERSONS
    )
    normalized = ((F.col(name) / workforce).alias(name) for name in SIGNALS)
    return classify_occupations(
        series.select(*OCCUPATION_SERIES_KEYS, *normalized), forecast
    )


def detect_anomalous_series(
    forecast: Forecast, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return series with an outlier ``signal`` relative to their peers, ranked by descending score.

    Each signal gets an absolute robust z-score against two peer groups: series in the same broad
    group and tier, and series in the same area. The lower score is used, so an area or group that
    is declining as a whole does not dominate the results.
    """
    series = enriched = _compute_signals(forecast)
    for peer_group, keys in {
        "in_group": ["broad", "teer"],
        "in_area": ["area"],
    }.items():
        # For a normal distribution, the outer quantiles are one standard deviation from the median.
        quantiles = F.array(
            *(F.percentile_approx(name, [0.16, 0.5, 0.84]) for name in SIGNALS)
        )
        enriched = join_computed_lookup(
            enriched, series.groupBy(*keys).agg(quantiles.alias(peer_group)), keys
        )

    def robust_z_score(quantiles: Column) -> Column:
        spread = F.greatest((quantiles[2] - quantiles[0]) / 2, F.lit(MIN_SPREAD))
        return F.abs(F.col("observed") - quantiles[1]) / spread

    index = F.col("index")
    group_quantiles = F.col("in_group")[index]
    area_quantiles = F.col("in_area")[index]
    signal = F.lit(list(SIGNALS))[index].alias("signal")
    top_signal = F.max(
        F.struct("score", signal, "observed", group_quantiles[1].alias("typical"))
    )
    anomalies = (
        enriched.select("*", F.posexplode(F.array(*SIGNALS)).alias("index", "observed"))
        .withColumn(
            "score",
            F.least(robust_z_score(group_quantiles), robust_z_score(area_quantiles)),
        )
        .filter(F.col("score") >= min_score)
        .groupBy(*OCCUPATION_COLUMNS)
        .agg(top_signal.alias("worst"))
        .select(*OCCUPATION_COLUMNS, "worst.*")
    )
    return number_rows(
        materialize(anomalies), [], ["-score", *OCCUPATION_SERIES_KEYS], "rank"
    )


def flag_unusual_series(
    spark: SparkSession, folder: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Rank series whose employment or demand is an outlier among similar occupations and areas.

    Scores every series and returns those at least ``min_score`` robust standard deviations from
    their peers. A threshold of 0 ranks every series that has a non-null value.
    """
    forecast = Forecast.read(spark, folder, [*OCCUPATION_SHEETS, *CODE_LISTS])
    return detect_anomalous_series(forecast, min_score)
