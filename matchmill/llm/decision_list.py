"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

Statistics = Mapping[str, np.ndarray]

_PRUNING_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, statistics: Statistics) -> np.ndarray:
        return (statistics[self.statistic] > self.threshold) == self.above


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its support and precision on training rows not matched by earlier rules."""

    conditions: tuple[Condition, ...]
    support: int
    precision: float

    def __str__(self) -> str:
        """Return the rule as a Spark SQL predicate."""
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule]) -> Column:
    """Return a column with the text of the first matching rule, or null if no rule matches."""
    branches = " ".join(f"WHEN {rule} THEN '{rule}'" for rule in rules)
    return expr(f"CASE {branches} END") if rules else lit(None).cast("string")


def learn_rules(
    statistics: Statistics, is_bad: np.ndarray, min_precision: float, min_support: int
) -> list[Rule]:
    """Learn an ordered list of rules that predict ``is_bad``. The input rows must be in random order.

    Each rule is grown on two thirds of the rows not matched by earlier rules and pruned on the remaining third.
    Learning stops at the first rule that falls below ``min_support``, or below ``min_precision`` either overall or
    on the pruning set.
    """
    rules, remaining = [], np.ones(len(is_bad), bool)
    while (remaining & is_bad).any():
        holdout = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            holdout[
                np.flatnonzero(remaining & class_mask)[
                    _PRUNING_FOLDS - 1 :: _PRUNING_FOLDS
                ]
            ] = True
        conditions = _prune_rule(
            _grow_rule(statistics, is_bad, remaining & ~holdout),
            statistics,
            is_bad,
            holdout,
        )
        matched = _match_conditions(conditions, statistics, remaining)
        low_precision = any(
            is_bad[mask].sum() < min_precision * mask.sum()
            for mask in (matched, matched & holdout)
        )
        if not conditions or matched.sum() < min_support or low_precision:
            break
        rules.append(
            Rule(tuple(conditions), int(matched.sum()), float(is_bad[matched].mean()))
        )
        remaining &= ~matched
    return rules


def _match_conditions(
    conditions: Sequence[Condition], statistics: Statistics, mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.holds(statistics) for condition in conditions)]
    )


def _grow_rule(
    statistics: Statistics, is_bad: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by information gain until only bad rows match or no split has a positive gain."""
    conditions = []
    while not is_bad[mask].all():
        candidates = (
            _find_best_split(name, values[mask], is_bad[mask])
            for name, values in statistics.items()
        )
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(statistics)
    return conditions


def _find_best_split(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition | None]:
    """Find the split on one statistic that maximizes FOIL gain: true positives times the increase in log precision."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return 0.0, None
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    bad_below = np.cumsum(np.bincount(inverse, is_bad))[:-1]
    support = np.stack([rows_below, len(is_bad) - rows_below])
    true_positives = np.stack([bad_below, is_bad.sum() - bad_below])
    gains = true_positives * (
        np.log2(np.maximum(true_positives, 1) / support) - math.log2(is_bad.mean())
    )
    above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    return gains.max() - 1e-9, Condition(
        name, bool(above), _round_between(uniques[split_idx], uniques[split_idx + 1])
    )


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= tolerance and value < high
        ),
        float(low),
    )


def _prune_rule(
    conditions: list[Condition],
    statistics: Statistics,
    is_bad: np.ndarray,
    holdout: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix of ``conditions`` with the best score on the held-out rows."""

    def score_prefix(length: int) -> int:
        matched = _match_conditions(conditions[:length], statistics, holdout)
        return int((matched & is_bad).sum()) - 2 * int((matched & ~is_bad).sum())

    return conditions[: max(range(1, len(conditions) + 1), key=score_prefix, default=0)]
