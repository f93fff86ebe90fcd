"""Decision lists of threshold rules, learned by sequential covering.

A rule is grown on two thirds of the rows that no earlier rule covers, by FOIL's information gain,
and pruned on the other third. See Fürnkranz and Widmer, "Incremental reduced error pruning", 1994,
and Cohen, "Fast effective rule induction", 1995.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Sample = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    value: float

    def holds(self, statistics: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        values = statistics[self.statistic]
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value}"


@dataclass(frozen=True)
class Rule:
    tests: tuple[Threshold, ...]

    def holds(self, statistics: Mapping):
        return reduce(and_, (condition.holds(statistics) for condition in self.tests))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.tests))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    sample: Sample, targets: np.ndarray, min_support: int = 2
) -> list[Rule]:
    """Learn rules that cover the positive rows in ``targets``, most general first.

    Learning stops at the first rule that covers fewer than ``min_support`` new rows or
    misclassifies at least half of them.
    """
    rules, remaining = [], np.arange(len(targets))
    while targets[remaining].any():
        by_class = remaining[np.argsort(~targets[remaining], kind="stable")]
        is_holdout = np.arange(len(by_class)) % 3 == 2
        conditions = _grow_rule(sample, targets, by_class[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, sample, targets, by_class[is_holdout])
        covered = rule.holds(sample)
        holdout_covered, newly_covered = (
            rows[covered[rows]] for rows in (by_class[is_holdout], remaining)
        )
        fails_holdout = 2 * targets[holdout_covered].sum() < len(holdout_covered)
        if (
            fails_holdout
            or len(newly_covered) < min_support
            or targets[newly_covered].mean() <= 0.5
        ):
            break
        rules.append(rule)
        remaining = remaining[~covered[remaining]]
    return rules


def _grow_rule(
    sample: Sample, targets: np.ndarray, rows: np.ndarray
) -> list[Threshold]:
    conditions = []
    while not targets[rows].all():
        splits = (
            _find_best_split(name, above, values[rows], targets[rows])
            for name, values in sample.items()
            for above in (True, False)
        )
        (gain, _), condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        rows = rows[condition.holds(sample)[rows]]
    return conditions


def _find_best_split(
    name: str, above: bool, values: np.ndarray, targets: np.ndarray
) -> tuple[tuple[float, float], Threshold | None]:
    """Return ``((gain, gap), threshold)`` for the best split. The normalised gap breaks ties."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    positives = np.cumsum(targets[order])
    splits = np.flatnonzero((values[1:] != values[:-1]) & (positives[:-1] > 0))
    if not len(splits):
        return (0.0, 0.0), None
    gains = positives[splits] * np.log2(
        positives[splits] / (splits + 1) / targets.mean()
    )
    best_split = splits[gains.argmax()]
    low, high = sorted(values[best_split : best_split + 2])
    return (gains.max(), (high - low) / values.std()), Threshold(
        name, above, _rounded_midpoint(low, high)
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the interval's midpoint, rounded to few significant digits."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    candidates = (
        value
        for value in rounded
        if abs(value - midpoint) <= (high - low) / 4 and value < high
    )
    return next(candidates, float(low))


def _prune_rule(
    conditions: list[Threshold], sample: Sample, targets: np.ndarray, rows: np.ndarray
) -> Rule:
    """Return the rule prefix with the best holdout score, or the full rule if none is positive."""

    def score_rule(rule: Rule) -> int:
        covered = targets[rows[rule.holds(sample)[rows]]]
        return 2 * covered.sum() - len(covered)

    prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
    best = max(prefixes, key=score_rule)
    return best if score_rule(best) > 0 else prefixes[-1]
