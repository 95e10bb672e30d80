"""Decision lists learned by sequential covering with reduced-error pruning (Fuernkranz and Widmer; Cohen).

Each step runs a single aggregation over the labelled rows. Only the resulting histogram is collected
to the driver, and its size does not depend on the row count.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Bins are log-scaled (about 4% wide) above _BIN_UNIT and linear below it. 35,000 bins cover all finite doubles.
_BIN_UNIT = 1e-3
_BINS_PER_E_FOLD = 24
# Number of sub-bins used to search the two bins on each side of a threshold when refining it.
_FINE_STEPS = 32


@dataclass(frozen=True, order=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        """Return the condition as a boolean column. Null values evaluate to false."""
        value = F.col(self.feature)
        return value.isNotNull() & (
            value > self.threshold if self.above else value <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions whose string representation is valid SQL."""

    conditions: tuple[Condition, ...] = ()

    def column(self) -> Column:
        """Return a boolean column that is true for rows matching every condition."""
        return reduce(
            operator.and_,
            (condition.column() for condition in self.conditions),
            F.lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    case = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case = case.when(rule.column(), str(rule))
    return case


class _Candidate(NamedTuple):
    gain: float
    margin: int
    condition: Condition
    negatives: int


def _collect_histograms(
    examples: DataFrame, features: Sequence[str], target: Column
) -> list[Row]:
    values = F.array(*(F.col(name).cast("double") for name in features))
    exploded = examples.select(
        target.alias("target"), F.posexplode(values).alias("feature", "value")
    )
    bins = exploded.dropna().groupBy(
        "feature",
        F.floor(F.asinh(F.col("value") / _BIN_UNIT) * _BINS_PER_E_FOLD).alias("bin"),
    )
    histograms = bins.agg(
        F.count_if("target").alias("positives"),
        F.count_if(~F.col("target")).alias("negatives"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return sorted(histograms.collect())


def _round_threshold_between(low: float, high: float) -> float:
    """Return a threshold with few significant digits in the middle half of the range, falling back to ``low``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )


def _generate_candidates(feature: str, bins: list[Row]) -> Iterator[_Candidate]:
    """Yield the ``<=`` and ``>`` candidates for each split between adjacent bins, scored by FOIL gain."""
    positives = sum(row.positives for row in bins)
    negatives = sum(row.negatives for row in bins)
    left_positives = left_negatives = 0
    for left, right in pairwise(bins):
        left_positives += left.positives
        left_negatives += left.negatives
        threshold = _round_threshold_between(left.high, right.low)
        counts = {
            False: (left_positives, left_negatives),
            True: (positives - left_positives, negatives - left_negatives),
        }
        for is_above, (tp, fp) in counts.items():
            if tp:
                gain = tp * (
                    math.log2(tp / (tp + fp))
                    - math.log2(positives / (positives + negatives))
                )
                yield _Candidate(
                    gain,
                    right.bin - left.bin,
                    Condition(feature, is_above, threshold),
                    fp,
                )


def _grow_rule(
    examples: DataFrame, features: Sequence[str], target: Column, max_conditions: int
) -> Rule:
    """Greedily add conditions until no negatives match or there is no gain. Ties go to the widest margin."""
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        histograms = groupby(
            _collect_histograms(examples.filter(rule.column()), features, target),
            lambda row: row.feature,
        )
        best = max(
            (
                cand
                for i, bins in histograms
                for cand in _generate_candidates(features[i], list(bins))
            ),
            default=None,
        )
        if best is None or best.gain <= 0:
            break
        rule = Rule((*rule.conditions, best.condition))
        if not best.negatives:
            break
    return rule


def _prune_rule(
    rule: Rule, holdout_df: DataFrame, target: Column
) -> tuple[Rule, float]:
    """Return the rule prefix with the fewest holdout errors, along with its holdout precision."""
    prefixes = [
        Rule(rule.conditions[:length]) for length in range(1, len(rule.conditions) + 1)
    ]
    counts = (
        F.array(
            F.count_if(prefix.column() & target), F.count_if(prefix.column() & ~target)
        )
        for prefix in prefixes
    )
    scored = zip(prefixes, holdout_df.agg(*counts).first(), strict=True)
    best, (tp, fp) = max(scored, key=lambda entry: entry[1][0] - entry[1][1])
    return best, tp / max(tp + fp, 1)


def _tune_threshold(
    condition: Condition, examples: DataFrame, target: Column
) -> Condition:
    """Return the condition with the nearby threshold that minimizes errors. Ties keep the current threshold."""
    value = F.col(condition.feature).cast("double")
    distance = (value - condition.threshold) / (
        2 * math.hypot(condition.threshold, _BIN_UNIT) / _BINS_PER_E_FOLD
    )
    sub_bins = examples.filter(F.abs(distance) <= 1).groupBy(
        F.ceil(distance * _FINE_STEPS)
    )
    net_positives = (F.count_if(target) - F.count_if(~target)).alias("surplus")
    histogram = sorted(
        sub_bins.agg(
            net_positives, F.min(value).alias("low"), F.max(value).alias("high")
        ).collect()
    )
    splits = [
        condition.threshold,
        *(
            _round_threshold_between(left.high, right.low)
            for left, right in pairwise(histogram)
        ),
    ]
    best = max(
        splits,
        key=lambda split: sum(
            row.surplus for row in histogram if (row.low > split) == condition.above
        ),
    )
    return replace(condition, threshold=best)


def _refine_thresholds(rule: Rule, examples: DataFrame, target: Column) -> Rule:
    """Tune each threshold while holding the other conditions fixed.

    Each was originally chosen at a coarse bin boundary, before the later conditions were added.
    """
    conditions = list(rule.conditions)
    for i, condition in enumerate(rule.conditions):
        other_conditions = Rule((*conditions[:i], *conditions[i + 1 :]))
        conditions[i] = _tune_threshold(
            condition, examples.filter(other_conditions.column()), target
        )
    return Rule(tuple(conditions))


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    target: Column,
    is_holdout: Column,
    *,
    min_precision: float = 0.9,
    max_rules: int = 12,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn an ordered list of rules covering the rows where ``target`` is true.

    Each rule is grown on the training rows and pruned on the rows selected by ``is_holdout``. The rows
    it covers are removed before the next rule is learned. Learning stops at the first rule whose
    holdout precision is below ``min_precision``. Rows with a null target are ignored, and no rules
    are returned unless both classes are present.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            examples.filter(~is_holdout), features, target, max_conditions
        )
        if not unpruned_rule.conditions:
            break
        rule, precision = _prune_rule(
            unpruned_rule, examples.filter(is_holdout), target
        )
        if precision < min_precision:
            break
        rule = _refine_thresholds(rule, examples.filter(~is_holdout), target)
        rules.append(rule)
        examples = examples.filter(~rule.column())
    return rules
