"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples, adding one condition at a time by information
gain, then pruned to its best prefix on the remaining third (Cohen, "Fast effective rule induction",
1995). The examples it covers are removed, and the next rule is learned from the rest. Each step is
one Spark aggregation over all examples; only a bounded-size histogram is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

# Candidate thresholds lie between bins that are about 2% wide, or 0.00002 wide near zero.
BINS_PER_UNIT, SMALLEST_SCALE = 50, 1e-3


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self) -> Column:
        value = col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _matches_rule(rule: Rule) -> Column:
    return reduce(and_, (condition.holds() for condition in rule), lit(True))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules in evaluation order."""

    rules: tuple[Rule, ...]

    def first_match(self) -> Column:
        """Build a ``CASE`` that returns the first matching rule as text, or null if none match."""
        if not self.rules:
            return lit(None).cast("string")
        first, *rest = (
            (_matches_rule(rule), " AND ".join(map(str, rule))) for rule in self.rules
        )
        return reduce(
            lambda case_expr, branch: case_expr.when(*branch), rest, when(*first)
        )


def _compute_histograms(
    examples: DataFrame, feature_cols: Sequence[str]
) -> list[list[Row]]:
    """Return each feature's non-empty bins in ascending order, with their min, max and counts."""
    bins = (
        examples.unpivot("flagged", list(feature_cols), "statistic", "value")
        .groupBy(
            "statistic", floor(asinh(col("value") / SMALLEST_SCALE) * BINS_PER_UNIT)
        )
        .agg(
            F.min("value").alias("least"),
            F.max("value").alias("most"),
            count_if("flagged").alias("flagged"),
            count("*").alias("total"),
        )
    )
    return [
        list(group)
        for _, group in groupby(sorted(bins.collect()), lambda row: row.statistic)
    ]


def _iter_candidate_splits(
    bins: Sequence[Row],
) -> Iterator[tuple[float, float, Condition]]:
    """Yield ``(gain, relative gap, condition)`` for splits between bins that improve precision."""
    positives = sum(row.flagged for row in bins)
    total = sum(row.total for row in bins)
    positives_below = total_below = 0
    for lower, upper in pairwise(bins):
        positives_below = positives_below + lower.flagged
        total_below = total_below + lower.total
        gap = (upper.least - lower.most) / (abs(upper.least) + abs(lower.most))
        counts_by_side = {
            False: (positives_below, total_below),
            True: (positives - positives_below, total - total_below),
        }
        for above, (true_positives, n_covered) in counts_by_side.items():
            if true_positives * total > positives * n_covered:
                gain = true_positives * math.log2(
                    true_positives * total / (positives * n_covered)
                )
                yield gain, gap, Condition(
                    lower.statistic, above, (lower.most + upper.least) / 2
                )


def _grow_rule(
    examples: DataFrame, feature_cols: Sequence[str], max_conditions: int
) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions:
        histograms = _compute_histograms(
            examples.filter(_matches_rule(rule)), feature_cols
        )
        splits = [
            split for bins in histograms for split in _iter_candidate_splits(bins)
        ]
        if not splits:
            break
        rule += (max(splits)[-1],)
    return rule


def _prune_rule(
    examples: DataFrame, rule: Rule, min_support: int, min_precision: float
) -> Rule:
    """Return the rule's best prefix on the pruning set, or ``()`` if it fails the thresholds."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    depth = sum(_matches_rule(prefix).cast("int") for prefix in prefixes)
    counts = (
        examples.groupBy(depth.alias("depth"), "pruning", "flagged").count().collect()
    )

    def count_covered(prefix: Rule, rows: Sequence[Row]) -> tuple[int, int]:
        covered = [row for row in rows if row.depth >= len(prefix)]
        return sum(r["count"] for r in covered if r.flagged), sum(
            r["count"] for r in covered
        )

    def score_prefix(prefix: Rule) -> tuple[int, int]:
        """Return true positives minus false positives on the pruning set, then on all examples."""
        subsets = ([row for row in counts if row.pruning], counts)
        return tuple(
            2 * true_positives - n_covered
            for true_positives, n_covered in (count_covered(prefix, s) for s in subsets)
        )

    best_prefix = max(prefixes, key=score_prefix)
    true_positives, n_covered = count_covered(best_prefix, counts)
    meets_thresholds = score_prefix(best_prefix)[0] >= 0 and true_positives >= max(
        min_support, min_precision * n_covered
    )
    return best_prefix if meets_thresholds else ()


def learn_decision_list(
    examples: DataFrame,
    feature_cols: Sequence[str],
    flagged: Column,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_support: int = 2,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules over the numeric ``feature_cols`` that identify the ``flagged`` examples.

    Training stops at the first rule that covers fewer than ``min_support`` flagged examples, has
    precision below ``min_precision``, or is mostly wrong on the pruning set. Examples containing
    nulls are skipped, and empty input produces no rules. Ties in gain are broken by the widest
    relative gap between bins, then by the feature name that sorts last.
    """
    features = [col(name).cast("double").alias(name) for name in feature_cols]
    # Split by feature hash so that duplicates cannot leak from the growing set to the pruning set.
    in_pruning_set = pmod(xxhash64(*feature_cols), lit(3)) == 0
    remaining = examples.select(
        *features, flagged.alias("flagged"), in_pruning_set.alias("pruning")
    ).dropna()
    rules: list[Rule] = []
    while len(rules) < max_rules:
        candidate = _grow_rule(
            remaining.filter("NOT pruning"), feature_cols, max_conditions
        )
        if not candidate or not (
            rule := _prune_rule(remaining, candidate, min_support, min_precision)
        ):
            break
        rules.append(rule)
        remaining = remaining.filter(~_matches_rule(rule))
    return DecisionList(tuple(rules))
