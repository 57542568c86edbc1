"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers and pruned on the other third, as in
incremental reduced error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, Column] | pd.DataFrame


@dataclass(frozen=True)
class Threshold:
    """The predicate ``feature > value`` if ``above`` is true, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Features) -> Column | pd.Series:
        """Evaluate the predicate on Spark columns or a pandas DataFrame."""
        return (
            features[self.feature] > self.value
            if self.above
            else features[self.feature] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features: Features) -> Column | pd.Series:
        """Evaluate the rule on Spark columns or a pandas DataFrame."""
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none matches."""
    if not rules:
        return F.lit(None).cast("string")
    first, *rest = rules
    case = F.when(first.holds(features), str(first))
    for rule in rest:
        case = case.when(rule.holds(features), str(rule))
    return case


def learn_rules(
    examples: pd.DataFrame,
    is_target: pd.Series,
    min_precision: float = 0.8,
    max_length: int = 4,
) -> list[Rule]:
    """Learn rules that identify the target class. The examples should be in random order.

    To avoid fitting label noise, learning stops at the first rule whose description length exceeds its information
    gain, or whose precision on the pruning set is below ``min_precision``.
    """
    rules = []
    while is_target.any():
        prune_mask = is_target.groupby(is_target).cumcount() % 3 == 2
        thresholds = _grow_rule(
            examples[~prune_mask], is_target[~prune_mask], max_length
        )
        if not thresholds:
            break
        rule = _prune_rule(thresholds, examples[prune_mask], is_target[prune_mask])
        covered = rule.holds(examples)
        eval_mask = covered & prune_mask if (covered & prune_mask).any() else covered
        gain_bits = _information_gain(
            is_target[covered].sum(), covered.sum(), is_target.mean()
        )
        if (
            gain_bits < len(rule.thresholds) * np.log2(examples.size)
            or is_target[eval_mask].mean() < min_precision
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_target = is_target[~covered]
    return rules


def _information_gain(
    n_targets: np.ndarray, n_covered: np.ndarray, prior: float
) -> np.ndarray:
    """Return the FOIL information gain, in bits, of the covered examples relative to the prior."""
    return n_targets * np.log2(n_targets / n_covered / prior)


def _grow_rule(
    examples: pd.DataFrame, is_target: pd.Series, max_length: int
) -> list[Threshold]:
    """Greedily add the threshold with the highest information gain until only targets are covered."""
    thresholds = []
    while len(thresholds) < max_length and not is_target.all():
        splits = [
            _find_best_threshold(examples[name], is_target, above)
            for name in examples
            for above in (True, False)
        ]
        (gain, _), threshold = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = threshold.holds(examples)
        examples, is_target = examples[covered], is_target[covered]
    return thresholds


def _find_best_threshold(
    feature: pd.Series, is_target: pd.Series, above: bool
) -> tuple[tuple, Threshold | None]:
    """Find the best split of a feature in one direction, scored as (gain, normalised gap around the threshold)."""
    order = np.argsort(
        -feature.to_numpy() if above else feature.to_numpy(), kind="stable"
    )
    values = feature.to_numpy()[order]
    cumulative_targets = np.cumsum(is_target.to_numpy()[order])
    split_indices = np.flatnonzero(
        (values[:-1] != values[1:]) & (cumulative_targets[:-1] > 0)
    )
    if not len(split_indices):
        return (0.0, 0.0), None
    gains = _information_gain(
        cumulative_targets[split_indices], split_indices + 1, is_target.mean()
    )
    last_covered, first_uncovered = values[split_indices[gains.argmax()] :][:2]
    score = gains.max(), abs(last_covered - first_uncovered) / values.std()
    return score, Threshold(
        feature.name, above, float(last_covered + first_uncovered) / 2
    )


def _prune_rule(
    thresholds: list[Threshold], examples: pd.DataFrame, is_target: pd.Series
) -> Rule:
    """Drop trailing thresholds if that improves true positives minus false positives on the pruning set."""

    def score_rule(rule: Rule) -> int:
        covered_labels = is_target[rule.holds(examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    longest_first = (
        Rule(tuple(thresholds[:length])) for length in range(len(thresholds), 0, -1)
    )
    return max(longest_first, key=score_rule)
