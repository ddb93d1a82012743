"""Decision lists of threshold rules, learned by sequential covering and applied as one Spark CASE expression.

Each rule is grown on two thirds of the uncovered examples using FOIL information gain and pruned on the other third
(Cohen, "Fast Effective Rule Induction", 1995). The examples it covers are removed before the next rule is learned.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PRECISION = 0.8
MIN_COVERED = 3
_N_FOLDS = 3

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A condition on one feature: `statistic > value` if `above` is true, otherwise `statistic <= value`."""

    statistic: str
    above: bool
    value: float

    def holds(self, features: Examples | Column) -> np.ndarray | Column:
        feature = features[self.statistic]
        return feature > self.value if self.above else feature <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def covers(self, features: Examples | Column) -> np.ndarray | Column:
        return reduce(
            operator.and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def first_matching_rule(rules: Sequence[Rule], features: Column) -> Column:
    """Return the string form of the first rule that matches the `features` struct, or null if none does."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    is_target: np.ndarray,
    min_precision: float = MIN_PRECISION,
    min_covered: int = MIN_COVERED,
) -> list[Rule]:
    """Learn rules that cover the target examples and return them in evaluation order. The examples must be shuffled.

    A rule must reach `min_precision` on both the remaining examples and its pruning set, and cover at least
    `min_covered` targets. It must also take fewer bits to encode than the targets it covers (minimum description
    length), which rejects rules that fit label noise. Learning stops when no choice of pruning fold yields such a rule.

    Within a feature, ties in gain go to the most extreme threshold. Across features, they go to the widest margin,
    then to the first feature. A split never separates equal values.
    """
    rules: list[Rule] = []
    uncovered, fold_ids = (
        np.ones(len(is_target), bool),
        np.arange(len(is_target)) % _N_FOLDS,
    )
    bits_per_threshold = math.log2(2 * len(examples) * len(is_target) + 1)

    def find_next_rule() -> Rule | None:
        for holdout_fold in range(_N_FOLDS):
            prune_mask = uncovered & (fold_ids == holdout_fold)
            if thresholds := _grow_rule(examples, is_target, uncovered & ~prune_mask):
                rule = _prune_rule(
                    thresholds, examples, (is_target - min_precision) * prune_mask
                )
                labels, holdout_labels = (
                    is_target[rule.covers(examples) & mask]
                    for mask in (uncovered, prune_mask)
                )
                precision = (
                    min(labels.mean(), holdout_labels.mean())
                    if holdout_labels.any()
                    else 0
                )
                if labels.sum() >= min_covered and precision >= min_precision:
                    bits_saved = labels.sum() * math.log2(
                        labels.mean() / is_target[uncovered].mean()
                    )
                    if bits_saved > bits_per_threshold * len(rule.thresholds):
                        return rule
        return None

    while rule := find_next_rule():
        rules.append(rule)
        uncovered &= ~rule.covers(examples)
    return rules


def _grow_rule(
    examples: Examples, is_target: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Greedily add the highest-gain threshold until only targets are covered or no split has positive gain."""
    thresholds = []
    while 0 < is_target[covered].sum() < covered.sum():
        splits = [
            _find_best_split(name, above, values[covered], is_target[covered])
            for name, values in examples.items()
            for above in (True, False)
        ]
        gain, _, threshold = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = covered & threshold.holds(examples)
    return thresholds


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, float, Threshold]:
    """Return the gain, normalized margin and threshold of the best split on one feature."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    n_targets = np.cumsum(is_target[order])[:-1]
    precision = np.maximum(n_targets, 1e-9) / np.arange(1, len(values))
    gaps = np.abs(np.diff(values))
    gains = np.where(gaps > 1e-9, n_targets * np.log2(precision / is_target.mean()), 0)
    best = int(np.argmax(gains))
    return (
        gains[best],
        gaps[best] / (values.std() or 1),
        Threshold(name, above, float(values[best : best + 2].mean())),
    )


def _prune_rule(
    thresholds: list[Threshold], examples: Examples, weights: np.ndarray
) -> Rule:
    """Return the shortest prefix of a grown rule that maximizes the total weight of the examples it covers."""
    prefixes = (
        Rule(tuple(thresholds[:length])) for length in range(1, len(thresholds) + 1)
    )
    return max(
        prefixes, key=lambda rule: round(weights[rule.covers(examples)].sum(), 9)
    )
