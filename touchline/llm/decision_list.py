"""Learning an ordered list of threshold rules by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from touchline.functions.frames import first_matching_label

# Every Nth example of each class is held out of the growing set and used for pruning.
_PRUNE_EVERY = 3

# Cost of a false positive relative to a false negative. A later rule can still cover a false negative.
_FALSE_POSITIVE_COST = 4

# Minimum z-score against random guessing, to avoid learning rules from label noise.
_SIGNIFICANCE_Z = 1.64


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, values):
        """Evaluate the condition on a NumPy array or Spark column of feature values."""
        return values > self.threshold if self.above else values <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with true and false positive counts on examples not covered by earlier rules."""

    conditions: tuple[Condition, ...]
    right: int = 0
    wrong: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def column(self) -> Column:
        predicate = lit(True)
        for condition in self.conditions:
            predicate &= condition.holds(col(condition.feature))
        return predicate


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none match."""
    return (
        first_matching_label({str(rule): rule.column() for rule in rules})
        if rules
        else lit(None).cast("string")
    )


def learn_rules(examples: np.ndarray, labels: np.ndarray) -> list[Rule]:
    """Learn rules that predict positive ``labels`` from ``examples``, a structured array with one field per feature.

    Each rule is grown on two thirds of the examples and pruned on the rest. The examples it covers are then removed,
    and the process repeats until the next rule is no better than chance.
    """
    rules = []
    while labels.any():
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        prune_mask = rank_in_class % _PRUNE_EVERY == 0
        conditions = _prune_rule(
            _grow_rule(examples[~prune_mask], labels[~prune_mask]),
            examples[prune_mask],
            labels[prune_mask],
        )
        covered = _coverage_mask(conditions, examples)
        true_pos = int(np.sum(covered & labels))
        false_pos = int(np.sum(covered & ~labels))
        if not conditions or true_pos - false_pos < _SIGNIFICANCE_Z * math.sqrt(
            true_pos + false_pos
        ):
            break
        rules.append(Rule(_drop_redundant_conditions(conditions), true_pos, false_pos))
        examples = examples[~covered]
        labels = labels[~covered]
    return rules


def _coverage_mask(conditions: Sequence[Condition], examples: np.ndarray) -> np.ndarray:
    covered = np.ones(len(examples), bool)
    for condition in conditions:
        covered &= condition.holds(examples[condition.feature])
    return covered


def _grow_rule(examples: np.ndarray, labels: np.ndarray) -> list[Condition]:
    conditions = []
    while not labels.all() and (condition := _find_best_condition(examples, labels)):
        conditions.append(condition)
        covered = _coverage_mask([condition], examples)
        examples = examples[covered]
        labels = labels[covered]
    return conditions


def _find_best_condition(examples: np.ndarray, labels: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest relative gap between values."""
    best, best_score = None, (1e-9, 0.0)
    for feature in examples.dtype.names:
        values, bins = np.unique(examples[feature], return_inverse=True)
        if len(values) < 2:
            continue
        cum_positives = np.cumsum(np.bincount(bins, labels))[:-1]
        cum_total = np.cumsum(np.bincount(bins))[:-1]
        gaps = np.diff(values) / (np.abs(values[1:]) + np.abs(values[:-1]))
        for above, true_pos, num_covered in (
            (False, cum_positives, cum_total),
            (True, labels.sum() - cum_positives, len(labels) - cum_total),
        ):
            gains = true_pos * np.log2(
                _weighted_precision(np.maximum(true_pos, 1), num_covered)
                / _weighted_precision(labels.sum(), len(labels))
            )
            index = np.lexsort((gaps, gains))[-1]
            if (gains[index], gaps[index]) > best_score:
                best_score = gains[index], gaps[index]
                best = Condition(
                    feature,
                    above,
                    _round_number_between(values[index], values[index + 1]),
                )
    return best


def _weighted_precision(true_pos, num_covered):
    return true_pos / (true_pos + _FALSE_POSITIVE_COST * (num_covered - true_pos))


def _round_number_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        float(low),
    )


def _prune_rule(
    conditions: list[Condition], examples: np.ndarray, labels: np.ndarray
) -> list[Condition]:
    """Return the shortest prefix of the rule that minimises misclassification cost on held-out examples."""

    def net_gain(prefix: list[Condition]) -> int:
        covered = _coverage_mask(prefix, examples)
        return np.sum(covered & labels) - _FALSE_POSITIVE_COST * np.sum(
            covered & ~labels
        )

    return max(
        (conditions[:length] for length in range(1, len(conditions) + 1)),
        key=net_gain,
        default=[],
    )


def _drop_redundant_conditions(conditions: list[Condition]) -> tuple[Condition, ...]:
    """Keep only the last bound per feature and direction, since it implies the earlier ones."""
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in conditions
        }.values()
    )
