"""Approximate nearest neighbours by cosine similarity, using locality-sensitive orderings.

Each ordering sorts all vectors along a Z-order curve over a few random projections and partitions
them into fixed-size cells, which are searched exhaustively. Cells therefore grow in number rather
than size, and adapt to the data density. Orderings are added until the neighbours stop improving,
as measured on all vectors. See Tao et al., "Quality and efficiency in high dimensional
nearest neighbor search", SIGMOD 2009.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workhorizon.execution import materialize
from workhorizon.operators.ranking import number_rows

CELL_SIZE = 1024
INITIAL_ORDERINGS = 4
PROJECTIONS = 16
# Stop when the second half of the orderings contributes at most this fraction of the result.
CONVERGENCE_THRESHOLD = 0.08

_NEIGHBOUR_SCHEMA = "key string, neighbour string, similarity double, ordering int"


def nearest_neighbours(
    df: DataFrame, key: str, vector_col: str, count: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return ``count`` ``neighbour`` rows per string ``key``, with exact cosine similarities.

    A key is never its own neighbour.
    """
    unit_vector = F.aggregate(
        vector_col,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda squared_norm: F.transform(
            vector_col, lambda x: x / F.sqrt(squared_norm)
        ),
    )
    points = materialize(
        df.select(F.col(key).alias("key"), unit_vector.alias("vector"))
    )
    top_k_df = None
    orderings = range(INITIAL_ORDERINGS)
    while True:
        candidates_df = (
            cells_of(points, orderings, max(cell_size, 2 * count + 2))
            .groupBy("ordering", "cell")
            .applyInArrow(lambda cell: _search_cell(cell, count), _NEIGHBOUR_SCHEMA)
        )
        top_k_df = materialize(
            _top_k_neighbours(
                candidates_df if top_k_df is None else candidates_df.union(top_k_df),
                count,
            )
        )
        in_second_half = (F.col("ordering") >= orderings.stop // 2).cast("int")
        if (
            top_k_df.agg(F.avg(in_second_half)).first()[0] or 0
        ) <= CONVERGENCE_THRESHOLD:
            return top_k_df.drop("ordering").withColumnRenamed("key", key)
        orderings = range(orderings.stop, 2 * orderings.stop)


def cells_of(points: DataFrame, orderings: range, cell_size: int) -> DataFrame:
    """Assign each point to one ``cell`` per ``ordering``. Cells are evenly sized."""
    codes_df = points.withColumn(
        "ordering", F.explode(F.lit(list(orderings)))
    ).withColumn("code", F.arrow_udf(_z_order_codes, "binary")("vector", "ordering"))
    numbered_df = number_rows(
        materialize(codes_df), ["ordering"], ["code", "key"], "place", size="size"
    )
    cell = F.expr(f"(place - 1) * ceil(size / {cell_size}) DIV size")
    return numbered_df.select("ordering", cell.alias("cell"), "key", "vector")


def _as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _z_order_codes(vectors: pa.Array, orderings: pa.Array) -> pa.Array:
    """Quantize randomly shifted projections to 16 bits and interleave them into Z-order codes."""
    points = _as_matrix(vectors)
    orderings = orderings.to_numpy()
    coordinates = np.empty((len(points), PROJECTIONS, 1), ">u2")
    for ordering in np.unique(orderings):
        rng = np.random.default_rng(ordering)
        directions = rng.normal(size=(points.shape[1], PROJECTIONS))
        projected = points[orderings == ordering] @ (
            directions / np.linalg.norm(directions, axis=0)
        )
        shifted = projected + rng.uniform(1, 3, PROJECTIONS)
        coordinates[orderings == ordering, :, 0] = shifted / 4 * 0xFFFF
    codes = np.packbits(
        np.unpackbits(coordinates.view(np.uint8), axis=2).swapaxes(1, 2), axis=2
    )
    code_type = pa.binary(2 * PROJECTIONS)
    return pa.Array.from_buffers(
        code_type, len(codes), [None, pa.py_buffer(codes.tobytes())]
    ).cast(pa.binary())


def _search_cell(cell: pa.Table, count: int) -> pa.Table:
    vectors = _as_matrix(cell["vector"])
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    k = min(count, len(cell) - 1)
    query_indices = np.repeat(np.arange(len(cell)), k)
    neighbour_indices = np.argpartition(-similarities, k, axis=1)[:, :k].ravel()
    return pa.table(
        {
            "key": cell["key"].take(query_indices),
            "neighbour": cell["key"].take(neighbour_indices),
            "similarity": similarities[query_indices, neighbour_indices],
            "ordering": cell["ordering"].take(query_indices),
        }
    )


def _top_k_neighbours(candidates_df: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` distinct neighbours per key, breaking ties by earliest ordering."""
    pairs_df = candidates_df.groupBy("key", "neighbour").agg(
        F.max("similarity").alias("similarity"), F.min("ordering").alias("ordering")
    )
    rank_window = Window.partitionBy("key").orderBy(
        -F.round("similarity", 12), "ordering", "neighbour"
    )
    ranked_df = pairs_df.withColumn("place", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("place") <= count).drop("place")
