"""Interpretable quality rules, learnt from labelled documents as a decision list.

Sequential covering (Fürnkranz and Widmer's IREP, 1994; Cohen's RIPPER, 1995) grows a conjunction of thresholds on two
thirds of the examples, prunes it on the other third, removes the covered examples, and repeats. Each step is one
Spark aggregation, and the learnt list compiles to a single CASE expression, so no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.columns import all_of
from erario.llm.columns import (
    unique_column_name,
    text_or_empty,
    with_column_computed_once,
)
from erario.llm.labels import sample_labelled_texts
from erario.llm.text_statistics import RATIOS, ratio, text_counts
from erario.session import materialize_with_size

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Threshold(NamedTuple):
    statistic: str
    above: bool
    value: float

    def holds(self, get_statistic: Callable[[str], Column]) -> Column:
        return (
            get_statistic(self.statistic) > self.value
            if self.above
            else get_statistic(self.statistic) <= self.value
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A document is rejected by the first rule whose thresholds all hold, and kept if none matches."""

    rules: tuple[Rule, ...] = ()

    def describe(self) -> list[str]:
        return [" and ".join(map(str, rule)) for rule in self.rules]

    def first_match(self, get_statistic: Callable[[str], Column]) -> Column:
        """Return the description of the first matching rule, or null if none matches."""
        case_expr = F.when(F.lit(False), "")
        for rule, description in zip(self.rules, self.describe()):
            case_expr = case_expr.when(_matches_rule(rule, get_statistic), description)
        return case_expr


@dataclass(frozen=True)
class RuleLearningSettings:
    """Hyperparameters for rule learning.

    A rule must reject at least ``min_support`` bad examples with a precision of at least ``min_precision``.
    Training uses up to ``max_examples`` labelled documents. Thresholds lie between the ``quantiles`` of each class.
    """

    max_rules: int = 12
    max_thresholds: int = 4
    min_support: int = 2
    min_precision: float = 0.8
    quantiles: int = 32
    max_examples: int = 30_000


class _Bin(NamedTuple):
    low: float
    high: float
    bad: int
    good: int


class _Split(NamedTuple):
    """A candidate split, ordered by gain and then by margin, the relative width of the gap around the threshold."""

    gain: float
    margin: float
    threshold: Threshold
    bad: int
    good: int


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: RuleLearningSettings = RuleLearningSettings(),
) -> DecisionList:
    """Learn rules that reject documents that pass the base checks but are labelled 0.

    Return an empty decision list if there are no such documents.
    """
    examples = sample_labelled_texts(docs, labels, label, settings.max_examples)
    counts = F.col("counts")
    counts_df = with_column_computed_once(
        examples, "counts", text_counts(F.col("text"))
    )
    uncovered_df = materialize_with_size(
        counts_df.filter(~_fails_base_checks(counts)).select(
            *(ratio(counts, name).alias(name) for name in RATIOS),
            (F.col("label") == 0).alias("bad"),
            (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("for_pruning"),
        )
    )
    edges = _compute_bin_edges(uncovered_df, settings.quantiles)
    rules = []
    while len(rules) < settings.max_rules:
        # Fall back to all uncovered examples, since the last few bad ones may all be in the pruning set.
        candidate = _grow_rule(
            uncovered_df.filter(~F.col("for_pruning")), edges, settings
        ) or _grow_rule(uncovered_df, edges, settings)
        rule = candidate and _prune_rule(uncovered_df, candidate, settings)
        if not rule:
            break
        rules.append(rule)
        uncovered_df = uncovered_df.filter(~_matches_rule(rule))
    return DecisionList(tuple(rules))


def with_quality_verdict(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``BASE_COUNTS`` columns, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching rule).

    A text fails the base checks if it has fewer than 20 words (including null or empty text) or over 30 percent of
    its words are in repeated windows. A document is kept if it passes these checks and matches no rule.
    """
    temp_col = unique_column_name(docs, "counts")
    counts = F.col(temp_col)
    required = [
        count for rule in rules.rules for t in rule for count in RATIOS[t.statistic]
    ]
    rejected_by = rules.first_match(partial(ratio, counts))
    flags = {
        "base_failed": _fails_base_checks(counts),
        "kept": ~_fails_base_checks(counts) & rejected_by.isNull(),
    }
    df = with_column_computed_once(
        docs, temp_col, text_counts(text_or_empty(), [*BASE_COUNTS, *required])
    )
    return df.withColumns(
        {**{c: counts[c] for c in BASE_COUNTS}, **flags, "rejected_by": rejected_by}
    ).drop(temp_col)


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter out documents that fail the base checks or match a rule, leaving the columns unchanged."""
    verdicts_df = with_quality_verdict(
        docs.select("text", F.struct("*").alias("document")), rules
    )
    return verdicts_df.filter("kept").select("document.*")


def _fails_base_checks(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _matches_rule(rule: Rule, get_statistic: Callable[[str], Column] = F.col) -> Column:
    return all_of(threshold.holds(get_statistic) for threshold in rule)


def _compute_bin_edges(examples: DataFrame, n_quantiles: int) -> dict[str, list[float]]:
    """Return per-class quantiles as bin edges, adding their midpoints so that no bin spans both sides of a wide gap."""
    probs = [step / n_quantiles for step in range(n_quantiles + 1)]
    per_class_df = examples.groupBy("bad").agg(
        *(F.percentile_approx(name, probs, 1000).alias(name) for name in RATIOS)
    )
    rows = per_class_df.collect()
    quantiles = {
        name: sorted({edge for row in rows for edge in row[name]}) for name in RATIOS
    }
    return {
        name: edges + [(low + high) / 2 for low, high in pairwise(edges)]
        for name, edges in quantiles.items()
    }


def _grow_rule(
    examples: DataFrame, edges: dict[str, list[float]], settings: RuleLearningSettings
) -> Rule:
    """Grow a rule by greedily adding the threshold with the highest information gain.

    Stop when the rule covers no good examples, no split qualifies, or ``max_thresholds`` is reached.
    """
    rule = ()
    while len(rule) < settings.max_thresholds:
        histograms = _build_histograms(examples.filter(_matches_rule(rule)), edges)
        splits = [
            split
            for name, bins in histograms.items()
            for split in _candidate_splits(name, bins)
        ]
        best = max(
            (
                split
                for split in splits
                if split.gain > 0 and split.bad >= settings.min_support
            ),
            default=None,
        )
        if best is None:
            break
        rule += (best.threshold,)
        if not best.good:
            break
    return rule


def _build_histograms(
    examples: DataFrame, edges: dict[str, list[float]]
) -> dict[str, list[_Bin]]:
    """Return the sorted non-empty bins of each statistic, with their min and max values and bad and good counts."""

    def assign_bin(name: str) -> Column:
        lower_edges = F.filter(
            F.lit(edges[name]).cast("array<double>"), lambda edge: edge < F.col(name)
        )
        return F.struct(
            F.lit(name).alias("statistic"),
            F.size(lower_edges).alias("bin"),
            F.col(name).alias("value"),
        )

    per_class_df = (
        examples.select("bad", F.inline(F.array(*map(assign_bin, RATIOS))))
        .groupBy("statistic", "bin", "bad")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("examples"),
        )
    )
    histograms = defaultdict(list)
    for row in sorted(per_class_df.collect(), key=lambda row: row.low):
        bins = histograms[row.statistic]
        bad = row.examples * row.bad
        good = row.examples * (not row.bad)
        if bins and row.low <= bins[-1].high:
            bins[-1] = _Bin(
                bins[-1].low,
                max(bins[-1].high, row.high),
                bins[-1].bad + bad,
                bins[-1].good + good,
            )
        else:
            bins.append(_Bin(row.low, row.high, bad, good))
    return histograms


def _candidate_splits(statistic: str, bins: Sequence[_Bin]) -> Iterator[_Split]:
    """Yield splits in both directions at each midpoint between adjacent bins, scored by Quinlan's FOIL gain."""
    total_bad = sum(b.bad for b in bins)
    total_good = sum(b.good for b in bins)
    bad_below = good_below = 0
    for lower, upper in pairwise(bins):
        bad_below = bad_below + lower.bad
        good_below = good_below + lower.good
        margin = (upper.low - lower.high) / upper.low
        midpoint = (lower.high + upper.low) / 2
        for above, bad, good in (
            (False, bad_below, good_below),
            (True, total_bad - bad_below, total_good - good_below),
        ):
            if bad:
                gain = bad * (
                    math.log2(bad / (bad + good))
                    - math.log2(total_bad / (total_bad + total_good))
                )
                yield _Split(
                    gain, margin, Threshold(statistic, above, midpoint), bad, good
                )


def _prune_rule(
    examples: DataFrame, rule: Rule, settings: RuleLearningSettings
) -> Rule:
    """Return the shortest prefix of ``rule`` with the highest smoothed precision on the pruning set.

    A prefix must meet ``min_support`` and ``min_precision`` on all examples. Return an empty rule if none does.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    bad, held_out = F.col("bad"), F.col("for_pruning")

    def count_matches(covered: Column) -> Column:
        return F.array(
            *(
                F.count_if(covered & subset)
                for subset in (bad, ~bad, held_out & bad, held_out & ~bad)
            )
        )

    scores = {}
    match_counts = examples.agg(
        *(count_matches(_matches_rule(prefix)) for prefix in prefixes)
    ).first()
    for prefix, (true_pos, false_pos, pruning_true_pos, pruning_false_pos) in zip(
        prefixes, match_counts
    ):
        if true_pos >= max(
            settings.min_support, settings.min_precision * (true_pos + false_pos)
        ):
            scores[prefix] = (pruning_true_pos + 1) / (
                pruning_true_pos + pruning_false_pos + 2
            )
    return max(scores, key=scores.get, default=())
