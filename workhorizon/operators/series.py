"""Operators for short annual time series, stored as one array per row.

After one aggregation, a series has at most one point per year, regardless of its input row count.
Subsequent calculations run within the row and need no further shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from numbers import Real

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhorizon.operators.ranking import number_rows
from workhorizon.operators.reshape import per_year_array, year_columns

SeriesFunction = Callable[[np.ndarray, np.ndarray], float | None]


def _point(year: Column, value: Column) -> Column:
    return F.struct(year.alias("year"), value.alias("value"))


def series_points(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each series by year into an ordered ``points`` array, omitting all-null years."""
    years = year_columns(df)
    points = F.zip_with(F.lit(list(years)), per_year_array(years, F.sum), _point)
    return df.groupBy(*keys).agg(
        F.filter(points, lambda p: p.value.isNotNull()).alias("points")
    )


def nest_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series' cells into ``points``, sorted by year and then value, nulls last.

    Values are not summed, so the array grows with the number of rows that share a series key.
    """
    years = year_columns(df)

    def build_year_points(year: Column, index: Column) -> Column:
        values = F.array_sort(F.transform("_rows", lambda row: row[index]))
        return F.transform(values, lambda value: _point(year, value))

    grouped_df = df.groupBy(*keys).agg(
        F.collect_list(per_year_array(years)).alias("_rows")
    )
    return grouped_df.select(
        *keys,
        F.flatten(F.transform(F.lit(list(years)), build_year_points)).alias("points"),
    )


def nest_cells_in_chunks(
    df: DataFrame, keys: Sequence[str], max_points: int
) -> DataFrame:
    """Build the arrays of :func:`nest_cells` in chunks of ``max_points``, one row per ``chunk``.

    Chunks are numbered from 0 within each series, and only the last may be shorter. Sorting and
    chunking a long series is distributed across tasks, so series length is not limited.
    """
    if max_points < 1:
        raise ValueError("a chunk holds at least one point")
    years = year_columns(df)
    cells_df = df.select(
        *keys, F.inline(F.zip_with(F.lit(list(years)), per_year_array(years), _point))
    )
    sorted_cells = F.array_sort(F.collect_list(F.struct("_place", "year", "value")))
    return (
        number_rows(cells_df, keys, ["year", "value"], "_place")
        .groupBy(*keys, F.expr(f"(_place - 1) DIV {max_points}").alias("chunk"))
        .agg(
            F.transform(sorted_cells, lambda cell: _point(cell.year, cell.value)).alias(
                "points"
            )
        )
    )


def with_period(series_df: DataFrame) -> DataFrame:
    """Add each series' first and last year, their values, and the ``span`` between the years."""
    first, last = (F.try_element_at("points", F.lit(index)) for index in (1, -1))
    return series_df.withColumns(
        {
            "first_year": first.year,
            "last_year": last.year,
            "span": last.year - first.year,
            "first_value": first.value,
            "last_value": last.value,
        }
    )


def apply_to_points(function: SeriesFunction, points_col: str = "points") -> Column:
    """Apply a Python ``function(years, values)`` to each series; it must return a number or None.

    Series are sent to Python in Arrow batches rather than one group at a time.
    """

    def apply_and_validate(years: np.ndarray, values: np.ndarray) -> float | None:
        result = function(years, values)
        if result is not None and (
            isinstance(result, bool) or not isinstance(result, Real)
        ):
            raise TypeError(
                f"a series function must return one number or None, not {result!r}"
            )
        return None if result is None else float(result)

    def apply_to_batch(batch: pa.Array) -> pa.Array:
        flat_points = batch.flatten()
        end_offsets = np.cumsum(batch.value_lengths().to_numpy()).tolist()
        years, values = (
            np.array(flat_points.field(name)) for name in ("year", "value")
        )
        ranges = zip([0, *end_offsets], end_offsets)
        return pa.array(
            [
                apply_and_validate(years[start:end], values[start:end])
                for start, end in ranges
            ],
            pa.float64(),
        )

    return F.arrow_udf(apply_to_batch, "double")(points_col)


def fill_gaps(series_df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Return one row per missing ``year``, with an imputed ``value`` and the ``method`` used.

    Interior gaps are linearly interpolated. Leading and trailing gaps take the nearest value.
    """
    keys = [name for name in series_df.columns if name != "points"]
    year = F.col("year")
    before = F.col("before")
    after = F.col("after")
    fraction = (year - before.year) / (after.year - before.year)
    interpolated = before.value + (after.value - before.value) * fraction
    value = F.coalesce(interpolated, before.value, after.value)
    method = F.when(interpolated.isNotNull(), "interpolated").when(
        value.isNotNull(), "carried"
    )
    return (
        series_df.withColumn(
            "year", F.explode(F.array_except(F.lit(list(years)), "points.year"))
        )
        .withColumns(
            {
                "before": F.array_max(
                    F.filter("points", lambda point: point.year < year)
                ),
                "after": F.array_min(
                    F.filter("points", lambda point: point.year > year)
                ),
            }
        )
        .select(
            *keys,
            "year",
            value.alias("value"),
            method.otherwise("unfilled").alias("method"),
        )
    )


def with_trend(series_df: DataFrame, target_year: int) -> DataFrame:
    """Fit a least squares line and add its ``slope``, ``projected`` value and ``r_squared``.

    Sums are mean-centred for numerical stability on series with large, nearly constant values.
    """

    def build_sum_expr(term: str) -> str:
        return f"aggregate(points, 0D, (so_far, p) -> so_far + {term})"

    is_constant = "array_min(points.value) = array_max(points.value)"
    return (
        series_df.selectExpr(
            "*",
            f"try_divide({build_sum_expr('p.year')}, size(points)) AS x",
            f"try_divide({build_sum_expr('p.value')}, size(points)) AS y",
        )
        .selectExpr(
            "*",
            f"{build_sum_expr('(p.year - x) * (p.year - x)')} AS xx",
            f"{build_sum_expr('(p.year - x) * (p.value - y)')} AS xy",
            f"{build_sum_expr('(p.value - y) * (p.value - y)')} AS yy",
        )
        .selectExpr(
            *series_df.columns,
            "try_divide(xy, xx) AS slope",
            f"y + try_divide(xy, xx) * ({target_year} - x) AS projected",
            f"if({is_constant}, NULL, try_divide(xy * xy, xx * yy)) AS r_squared",
        )
    )
