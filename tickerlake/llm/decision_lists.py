"""Decision lists of threshold rules, learned by sequential covering and applied as a Spark conditional expression.

Rules are grown by information gain and pruned on a holdout set, as in Cohen, "Fast Effective Rule Induction"
(1995).
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules that predict the positive class, in evaluation order. Examples that match no rule are negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
        expression = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            expression = expression.when(rule.holds(features), str(rule))
        return expression


def learn_decision_list(
    examples: pd.DataFrame,
    is_positive: pd.Series,
    min_precision: float = 0.75,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that predict the positive class. The examples should be in random order.

    Examples not covered by an earlier rule are split, stratified by class: two thirds to grow the next rule and one
    third to prune it. Learning stops when no positives remain or a rule's precision falls below `min_precision`.
    Precision is measured on the holdout set, or on all remaining examples if the rule covers none of the holdout set.
    """
    rules = []
    while is_positive.any():
        is_holdout = is_positive.groupby(is_positive).cumcount() % 3 == 2
        conditions = _grow_rule(
            examples[~is_holdout], is_positive[~is_holdout], max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(conditions, examples[is_holdout], is_positive[is_holdout])
        covered = rule.holds(examples)
        eval_mask = covered & is_holdout if (covered & is_holdout).any() else covered
        if (
            is_positive[covered].sum() < 2
            or is_positive[eval_mask].mean() < min_precision
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_positive = is_positive[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: pd.DataFrame, is_positive: pd.Series, max_conditions: int
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered, up to `max_conditions`."""
    conditions = []
    while len(conditions) < max_conditions and not is_positive.all():
        splits = (
            _find_best_split(examples[name], is_positive, above)
            for name in examples
            for above in (True, False)
        )
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples)
        examples, is_positive = examples[covered], is_positive[covered]
    return conditions


def _find_best_split(
    values: pd.Series, is_positive: pd.Series, above: bool
) -> tuple[float, float, Condition | None]:
    """Return the gain, relative gap and condition of the best split at a midpoint between two adjacent values."""
    order = np.argsort(-values.to_numpy() if above else values.to_numpy())
    sorted_values = values.to_numpy()[order]
    split_indices = np.flatnonzero(np.diff(sorted_values))
    if not len(split_indices):
        return 0.0, 0.0, None
    true_positives = np.cumsum(is_positive.to_numpy()[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / is_positive.mean()
    )
    last_covered, first_uncovered = sorted_values[
        split_indices[gains.argmax()] + np.arange(2)
    ]
    relative_gap = abs(last_covered - first_uncovered) / (
        abs(last_covered) + abs(first_uncovered)
    )
    return (
        gains.max(),
        relative_gap,
        Condition(values.name, above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(
    conditions: list[Condition], examples: pd.DataFrame, is_positive: pd.Series
) -> Rule:
    """Return the rule prefix with the fewest errors, preferring the shortest on a tie."""

    def score_rule(rule: Rule) -> int:
        covered_labels = is_positive[rule.holds(examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(tuple(conditions[:size])) for size in range(1, len(conditions) + 1)),
        key=score_rule,
    )
