"""Quality rules: a decision list learned from labelled text statistics.

Rules are found by sequential covering as in Cohen, "Fast Effective Rule Induction" (1995). Each is
grown on two thirds of the rows that no earlier rule covers and pruned on the other third. The list
is applied as one CASE expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.llm.expressions import let, text_or_empty
from tidehouse.llm.frames import with_struct_fields
from tidehouse.llm.learning import MAX_TRAINING_ROWS
from tidehouse.llm.text_statistics import FEATURES, labelled_features, text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_FEATURE_INDEX = {name: index for index, name in enumerate(FEATURES)}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def test(self, value):
        """Apply the condition to a column or an array of its feature."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Conjunctions that reject a text, in the order in which they are tried."""

    rules: tuple[Rule, ...] = ()

    def descriptions(self) -> list[str]:
        return [" and ".join(map(str, rule)) for rule in self.rules]

    def first_match(self, statistics: Column) -> Column:
        """The description of the first rule that fires, or null."""
        case = F.when(F.lit(False), F.lit(""))
        for rule, description in zip(self.rules, self.descriptions()):
            tests = (part.test(FEATURES[part.feature](statistics)) for part in rule)
            case = case.when(reduce(and_, tests), description)
        return case

    def verdict(self, statistics: Column) -> Column:
        """The statistics together with `base_failed`, `kept` and the learned `rule` that fired."""
        n_words = statistics["n_words"]
        rule = self.first_match(statistics)
        repetitive = 100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        base_failed = (n_words < MIN_WORDS) | repetitive
        return (
            statistics.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & rule.isNull())
            .withField("rule", rule)
        )


def _coverage_mask(rule: Sequence[Condition], features: np.ndarray) -> np.ndarray:
    tests = (part.test(features[:, _FEATURE_INDEX[part.feature]]) for part in rule)
    return reduce(and_, tests, np.ones(len(features), dtype=bool))


def _find_best_condition(features: np.ndarray, bad: np.ndarray) -> Condition | None:
    """The threshold with the highest FOIL gain; of equally good ones, that in the widest gap."""
    best, best_merit = None, (0.0, np.inf)
    for name, column in zip(FEATURES, features.T):
        values, positions = np.unique(column, return_inverse=True)
        if len(values) < 2:
            continue
        rows_below = np.cumsum(np.bincount(positions))[:-1]
        bad_below = np.cumsum(np.bincount(positions, bad))[:-1]
        bad_above = bad.sum() - bad_below
        rows_above = len(bad) - rows_below
        sides = {False: (bad_below, rows_below), True: (bad_above, rows_above)}
        for above, (hits, covered) in sides.items():
            gains = hits * np.log(np.maximum(hits, 1) / covered / bad.mean())
            cut = int(gains.argmax())
            low, high = values[cut : cut + 2]
            merit = (round(gains[cut], 9), (high - low) / column.std())
            if merit > best_merit:
                best = Condition(name, above, float(low + high) / 2)
                best_merit = merit
    return best


def _grow_rule(features: np.ndarray, bad: np.ndarray) -> Rule:
    """Add conditions until only bad rows are covered or no condition helps."""
    rule = ()
    while bad.any() and (condition := _find_best_condition(features, bad)):
        rule += (condition,)
        covered = _coverage_mask([condition], features)
        features, bad = features[covered], bad[covered]
    return rule


def _prune_rule(rule: Rule, features: np.ndarray, bad: np.ndarray) -> Rule:
    """Keep the shortest start of a rule that makes the fewest errors on rows it hasn't seen."""
    starts = (rule[:length] for length in range(1, len(rule) + 1))
    return min(starts, key=lambda start: (_coverage_mask(start, features) != bad).sum())


def fit_decision_list(
    features: np.ndarray,
    bad: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.75,
) -> DecisionList:
    """Learn rules until the next would cover too few bad rows or too many good ones."""
    rules = []
    held_back = np.arange(len(bad)) % 3 == 2
    while grown := _grow_rule(features[~held_back], bad[~held_back]):
        rule = _prune_rule(grown, features[held_back], bad[held_back])
        covered = _coverage_mask(rule, features)
        if bad[covered].sum() < min_support or bad[covered].mean() < min_precision:
            break
        rules.append(rule)
        features = features[~covered]
        bad = bad[~covered]
        held_back = held_back[~covered]
    return DecisionList(tuple(rules))


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DecisionList:
    """Learn from at most `max_rows` texts whose `quality` is labelled. No labels give no rules."""
    features, good = labelled_features(docs, labels, max_rows)
    return fit_decision_list(features, ~good)


def _verdict(rules: DecisionList) -> Column:
    return let(text_statistics(text_or_empty()), rules.verdict)


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add to every row its statistics, `base_failed`, `kept` and the learned `rule` that fired.

    A text fails the base test if it has under 20 words, as a null or empty one does, or if over
    30% of its words lie in repeated windows. It is kept if it passes and no rule fires.
    """
    return with_struct_fields(docs, _verdict(rules))


def drop_rejected(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows that `apply_rules` keeps, with their own columns."""
    return docs.filter(_verdict(rules)["kept"])
