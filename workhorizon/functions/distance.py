"""Optimal string alignment (OSA) distance of up to two edits, using only built-in expressions.

In the SQL below, ``transform(array(x), name -> ...)[0]`` evaluates ``x`` once and binds it to
``name``, and ``get(array(0, 1), n)`` returns ``n`` if it is in the array and null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from workhorizon.functions.columns import quoted

# 1-based position of the first code point at which two strings differ.
_FIRST_MISMATCH_SQL = "int(array_position(zip_with(split({}, ''), split({}, ''), (x, y) -> x <=> y), false))"


def alignment_distance(first: str, second: str) -> Column:
    """Return the OSA distance between two string columns; null if it exceeds 2 or either is null.

    Each insertion, deletion, substitution or adjacent transposition of code points costs 1, and no
    substring is edited twice. Levenshtein distance counts a transposition as 2, so it lies between
    one and two times the OSA distance and is enough to resolve most pairs. For the remaining pairs,
    the two edits must be at the first and last mismatch, so transpositions are only checked there.
    """
    a, b = quoted(first), quoted(second)
    head_transposed = f"substr({a}, head, 2) = reverse(substr({b}, head, 2))"
    tail_transposed = f"substr({a}, -tail - 1, 2) = reverse(substr({b}, -tail - 1, 2))"
    mismatch_length = f"least(length({a}), length({b})) - head - tail + 2"

    def build_cost_sql(head_swaps: int, tail_swaps: int) -> str:
        """Build SQL for the transposition count plus remaining edits; null if over one remains."""
        num_swaps = head_swaps + tail_swaps
        substrings = (
            f"substr({column}, head + {2 * head_swaps}, length({column}) - head - tail + {2 - 2 * num_swaps})"
            for column in (a, b)
        )
        return (
            f"{num_swaps} + get(array(0, 1), levenshtein({', '.join(substrings)}, 1))"
        )

    min_cost_sql = f"""transform(array({_FIRST_MISMATCH_SQL.format(a, b)}), head -> transform(
        array({_FIRST_MISMATCH_SQL.format(f"reverse(substr({a}, head))", f"reverse(substr({b}, head))")}),
        tail -> least(plain,
            if({mismatch_length} >= 2 AND {head_transposed}, {build_cost_sql(1, 0)}, NULL),
            if({mismatch_length} >= 2 AND {tail_transposed}, {build_cost_sql(0, 1)}, NULL),
            if({mismatch_length} >= 4 AND {head_transposed} AND {tail_transposed}, {build_cost_sql(1, 1)}, NULL)))[0])[0]"""
    distance_sql = f"transform(array(levenshtein({a}, {b}, 4)), plain -> if(plain > 1, {min_cost_sql}, plain))[0]"
    return F.expr(f"get(array(0, 1, 2), {distance_sql})")
