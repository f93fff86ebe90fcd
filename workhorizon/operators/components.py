"""Connected components by randomised contraction.

Each iteration draws a new pseudo-random order and merges every node into its first neighbour in
that order. This removes a constant fraction of the nodes, so even a long chain takes a logarithmic
number of iterations, each on a smaller graph. See Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.operators.joins import join_computed_lookup, join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, a member node's ID."""
    edges = materialize(edges.toDF("a", "b"))
    label_stack = []
    while not label_stack or not edges.isEmpty():
        labels_df = materialize(_min_neighbour_labels(edges, seed=len(label_stack)))
        label_stack.append(labels_df)
        for endpoint in "ab":
            edges = join_lookup(
                edges, labels_df.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
            )
        contracted_df = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(contracted_df.filter("a <> b").distinct())
    components_df = label_stack.pop()
    while label_stack:
        joined_df = join_computed_lookup(
            label_stack.pop(), components_df.toDF("component", "final"), ["component"]
        )
        components_df = joined_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return materialize(components_df)


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = (
        F.struct(F.xxhash64(F.lit(seed), c), F.col(c).alias("node")) for c in "ab"
    )
    endpoints_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_nodes).alias("first"),
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("component"))
