"""Learn an ordered list of threshold rules by sequential covering, using Spark aggregations.

Implements incremental reduced-error pruning as in Cohen's RIPPER (1995). Each rule is grown one
condition at a time on two thirds of the examples and pruned on the other third. Covered examples
are then removed. No sampling is needed: each step is one aggregation returning a few hundred rows.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Values are binned by asinh(value / resolution): finely near 0, in steps of 6% further out.
_RESOLUTION = 0.001
_BINS_PER_E_FOLD = 16


@dataclass(frozen=True, order=True)
class Condition:
    """``feature >= threshold`` if ``at_least``, else ``feature < threshold``; false for null."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        return (F.col(self.feature) >= self.threshold).eqNullSafe(self.at_least)

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def column(self) -> Column:
        return reduce(
            operator.and_, (cond.column() for cond in self.conditions), F.lit(True)
        )

    def simplified(self) -> "Rule":
        """Return a rule with only the last (tightest) condition per feature and direction."""
        return Rule(
            tuple({(c.feature, c.at_least): c for c in self.conditions}.values())
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that classify a row as bad. A row that matches no rule is good."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE WHEN`` that returns the first matching rule as a string, or null."""
        cases = F.when(F.lit(False), F.lit(""))
        return reduce(
            lambda acc, rule: acc.when(rule.column(), str(rule)), self.rules, cases
        )


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    is_bad: Column,
    in_pruning_set: Column,
    min_precision: float = 0.8,
    min_covered: int = 3,
) -> DecisionList:
    """Learn rules over the numeric ``features`` that cover the bad ``examples``.

    The examples are scanned once per step, so they should be materialized. Learning stops at the
    first rule that covers fewer than ``min_covered`` bad examples or falls below
    ``min_precision``, either overall or on the rows selected by ``in_pruning_set``. The list is
    empty if either class has no examples. Ties between conditions are broken by the widest gap
    between the values on either side of the threshold, then by feature name.
    """
    df = examples.select(
        *features, is_bad.alias("_bad"), in_pruning_set.alias("_pruning")
    )
    rules = []
    while (grown_rule := _grow_rule(df.filter("NOT _pruning"), features)).conditions:
        rule, held_out, overall = _prune_rule(grown_rule, df)
        is_precise = all(
            bad >= min_precision * (bad + good) for bad, good in (held_out, overall)
        )
        if overall.bad < min_covered or not is_precise:
            break
        rules.append(rule)
        df = df.filter(~rule.column())
    return DecisionList(tuple(rules))


def _class_counts(is_covered: Column) -> list[Column]:
    bad = F.col("_bad")
    return [
        F.count_if(is_covered & bad).alias("bad"),
        F.count_if(is_covered & ~bad).alias("good"),
    ]


def _grow_rule(examples: DataFrame, features: Sequence[str]) -> Rule:
    """Add the condition with the highest FOIL gain until no good example is covered."""
    rule, covered_good = Rule(), True
    while covered_good:
        bins = _build_histograms(examples.filter(rule.column()), features)
        by_feature = groupby(bins, key=lambda row: row.feature)
        splits = [
            split for _, group in by_feature for split in _candidate_splits(list(group))
        ]
        if not splits:
            break
        *_, condition, covered_good = min(splits)
        rule = Rule((*rule.conditions, condition))
    return rule


def _build_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect the non-empty bins, sorted. Doubles span under 25,000 bins at any row count."""
    numeric_cols = [F.col(name).cast("double").alias(name) for name in features]
    values = examples.unpivot("_bad", numeric_cols, "feature", "value").dropna()
    bin_id = F.round(F.asinh(F.col("value") / _RESOLUTION) * _BINS_PER_E_FOLD).alias(
        "number"
    )
    min_max = [F.min("value").alias("lowest"), F.max("value").alias("highest")]
    bins = values.groupBy("feature", bin_id).agg(*min_max, *_class_counts(F.lit(True)))
    return sorted(bins.collect())


def _candidate_splits(bins: list[Row]) -> Iterator[tuple[float, float, Condition, int]]:
    """Yield (-gain, -gap, condition, good examples covered) for each split with positive gain."""
    num_bad = sum(row.bad for row in bins)
    num_good = sum(row.good for row in bins)
    bad_below = good_below = 0
    for lower, upper in pairwise(bins):
        bad_below = bad_below + lower.bad
        good_below = good_below + lower.good
        sides = {
            False: (bad_below, good_below),
            True: (num_bad - bad_below, num_good - good_below),
        }
        for at_least, (bad, good) in sides.items():
            if bad * num_good > num_bad * good:
                gain = bad * math.log2(
                    bad * (num_bad + num_good) / (num_bad * (bad + good))
                )
                threshold = _round_number_between(lower.highest, upper.lowest)
                condition = Condition(lower.feature, at_least, threshold)
                yield -gain, lower.number - upper.number, condition, good


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (x for x in candidates if x > low and abs(x - midpoint) <= (high - low) / 4),
        high,
    )


def _prune_rule(rule: Rule, examples: DataFrame) -> tuple[Rule, Row, Row]:
    """Return the best rule prefix with its class counts on the pruning set and overall.

    Minimises pruning-set error. Ties go to the shortest prefix, but the full rule is kept if no
    prefix covers any pruning example.
    """
    prefixes = [
        Rule(rule.conditions[: n + 1]).simplified() for n in range(len(rule.conditions))
    ]
    scopes = (F.col("_pruning"), F.lit(True))
    aggs = [
        F.struct(*_class_counts(p.column() & scope))
        for p in prefixes
        for scope in scopes
    ]
    counts = examples.agg(*aggs).first()
    candidates = list(zip(prefixes, counts[::2], counts[1::2]))
    if not any(counts[0]):
        return candidates[-1]
    return max(candidates, key=lambda candidate: candidate[1].bad - candidate[1].good)
