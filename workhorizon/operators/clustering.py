"""k-means clustering over all rows, initialized from the best of several k-means|| runs.

Restarts help avoid poor local optima. Each run is initialized from the full dataset and scored
by its cost on the full dataset.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize, run_concurrently

RESTARTS = 5
PASSES_PER_RESTART = 8
CONVERGENCE_THRESHOLD = 0.01


def k_means(
    df: DataFrame, vector_col: str, num_features: int, num_clusters: int
) -> DataFrame:
    """Add a zero-based ``cluster``, its mean as ``centre``, and the row's ``distance`` to it.

    Iteration stops when at most 1% of the rows would be reassigned to another cluster.
    """
    # Non-nullable scalar columns keep the generated distance code small enough to compile.
    feature_cols = [f"_axis{index}" for index in range(num_features)]
    df = materialize(df).selectExpr(
        "*",
        *(
            f"coalesce({vector_col}[{index}], 0D) AS {name}"
            for index, name in enumerate(feature_cols)
        ),
    )
    # Rows are assigned to the nearest of ``centres``; ``means`` holds the resulting cluster means.
    initial_centres = _initialize_centres(df, feature_cols, num_clusters)
    centres, means, _ = _lloyd_pass(df, feature_cols, initial_centres, initial_centres)
    while True:
        next_centres, next_means, reassigned_fraction = _lloyd_pass(
            df, feature_cols, centres, means
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        centres, means = next_centres, next_means
    squared_diffs = F.zip_with(vector_col, "centre", lambda a, b: (a - b) * (a - b))
    return (
        df.withColumn("cluster", _nearest_cluster(feature_cols, centres))
        .withColumn("centre", F.lit(means.tolist())[F.col("cluster")])
        .withColumn(
            "distance",
            F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)),
        )
        .drop(*feature_cols)
    )


def _lloyd_pass(
    df: DataFrame,
    feature_cols: list[str],
    prev_centres: np.ndarray,
    centres: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the centres and means of non-empty clusters, and the fraction of rows reassigned."""
    clusters = (
        df.withColumns(
            {
                "old": _nearest_cluster(feature_cols, prev_centres),
                "new": _nearest_cluster(feature_cols, centres),
            }
        )
        .groupBy("new")
        .agg(
            *map(
                F.expr,
                [
                    "count(*)",
                    "count_if(old <> new)",
                    *(f"avg({c})" for c in feature_cols),
                ],
            )
        )
        .collect()
    )
    if not clusters:
        return centres, centres, 0.0
    stats = np.array(sorted(clusters))
    return (
        centres[stats[:, 0].astype(int)],
        stats[:, 3:],
        stats[:, 2].sum() / stats[:, 1].sum(),
    )


def _initialize_centres(
    df: DataFrame, feature_cols: list[str], num_clusters: int
) -> np.ndarray:
    if num_clusters < 2 or df.isEmpty():
        return np.zeros((1, len(feature_cols)))
    features_df = df.select(array_to_vector(F.array(*feature_cols)).alias("features"))

    def fit_with_seed(seed: int) -> tuple[float, list]:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=3, maxIter=PASSES_PER_RESTART
        ).fit(features_df)
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    _, centres = min(run_concurrently(fit_with_seed, range(RESTARTS)).values())
    return np.array(centres)


def _squared_distance(feature_cols: list[str], centre: list[float]) -> str:
    return " + ".join(
        f"({c} - {x!r}D) * ({c} - {x!r}D)" for c, x in zip(feature_cols, centre)
    )


def _nearest_cluster(feature_cols: list[str], centres: np.ndarray) -> Column:
    candidates = (
        f"struct({_squared_distance(feature_cols, centre)} AS gap, {index} AS cluster)"
        for index, centre in enumerate(centres.tolist())
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).cluster")
