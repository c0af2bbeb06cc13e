"""Interpretable quality rules, learned as a decision list.

Sequential covering learns one rule at a time for the minority class. A rule is grown on two thirds
of the examples by adding the threshold with the best FOIL gain, and pruned on the rest. The
examples it covers are then removed (Fürnkranz and Widmer, 1994; Cohen, 1995). The final list
compiles to a single ``CASE`` expression over text statistics.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, struct, when

from kerbwatch.llm.columns import with_struct_fields
from kerbwatch.llm.text_statistics import with_text_statistics
from kerbwatch.llm.training import collect_examples, sample_labelled_texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Statistics available to rules, as (numerator, optional denominator) count columns.
STATISTICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class RuleSettings:
    """Training settings. Rules are learned from at most ``max_examples`` labelled texts.

    A rule must correctly cover at least ``min_cover`` examples and reach ``min_precision``.
    Training stops after ``patience`` consecutive rejected rules.
    """

    max_examples: int = 30_000
    max_rules: int = 32
    max_conditions: int = 4
    min_cover: int = 3
    min_precision: float = 0.75
    patience: int = 3
    seed: int = 0


def statistic(name: str) -> Column:
    """Compute one of ``STATISTICS`` from a text's count columns, treating 0/0 as 0."""
    numerator, denominator = STATISTICS[name]
    return col(numerator) / (greatest(denominator, lit(1)) if denominator else 1)


@dataclass(frozen=True)
class Condition:
    """A predicate that compares a statistic with a threshold, using ``>`` or ``<=``."""

    name: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, examples: pd.DataFrame) -> np.ndarray:
        masks = (cond.holds(examples[cond.name].to_numpy()) for cond in self.conditions)
        return reduce(and_, masks, np.ones(len(examples), bool))

    def expression(self) -> Column:
        return reduce(
            and_, (cond.holds(statistic(cond.name)) for cond in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules that override a default keep or drop decision."""

    rules: tuple[Rule, ...] = ()
    keep_by_default: bool = True

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the text statistics, ``base_failed``, the ``kept`` flag and the matching ``rule``.

        The base rule takes precedence. It rejects texts with fewer than ``MIN_WORDS`` words,
        including null and empty ones, or with over ``MAX_REPEAT_PERCENT`` percent of their words in
        repeated windows. ``rule`` is the first matching rule, or null if none matches. Every row is
        evaluated, including duplicates, without a shuffle. Empty input produces an empty result.
        """
        base_failed = (col("n_words") < MIN_WORDS) | (
            100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
        )

        def make_decision(failed: bool, kept: bool, rule: str | None) -> Column:
            reason = lit(rule).cast("string").alias("rule")
            return struct(
                lit(failed).alias("base_failed"), lit(kept).alias("kept"), reason
            )

        case_expr = when(base_failed, make_decision(True, False, "base"))
        for rule in self.rules:
            override = make_decision(False, not self.keep_by_default, str(rule))
            case_expr = case_expr.when(rule.expression(), override)
        default = make_decision(False, self.keep_by_default, None)
        return with_struct_fields(
            with_text_statistics(docs), case_expr.otherwise(default)
        )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DecisionList:
    """Learn rules from the ``text`` of the documents that ``labels`` marks as good (1) or bad (0).

    See :func:`~kerbwatch.llm.training.sample_labelled_texts` for null and duplicate label handling.
    A single class yields no rules and becomes the default. With no labels the default is to keep.
    """
    sample_df = sample_labelled_texts(
        docs, labels, settings.max_examples, settings.seed
    )
    stats_df = with_text_statistics(sample_df).select(
        "draw", "label", *(statistic(name).alias(name) for name in STATISTICS)
    )
    table = collect_examples(
        stats_df, settings.max_examples, lit(1), settings.max_examples
    )
    return fit_decision_list(
        table.select(list(STATISTICS)).to_pandas(), table["label"].to_numpy(), settings
    )


def fit_decision_list(
    examples: pd.DataFrame, labels: np.ndarray, settings: RuleSettings = RuleSettings()
) -> DecisionList:
    """Fit a decision list by sequential covering. ``examples`` has one column per statistic."""
    keep_by_default = bool(2 * labels.sum() >= len(labels))
    target = labels != keep_by_default
    rng = np.random.default_rng(settings.seed)
    rules, failures = [], 0
    while (
        target.any()
        and failures < settings.patience
        and len(rules) < settings.max_rules
    ):
        grow_mask = rng.random(len(target)) < 2 / 3
        unpruned_rule = _grow_rule(
            examples[grow_mask], target[grow_mask], settings.max_conditions
        )
        rule = _prune_rule(unpruned_rule, examples[~grow_mask], target[~grow_mask])
        covered = rule.covers(examples)
        meets_precision = all(
            target[mask].sum() >= settings.min_precision * mask.sum()
            for mask in (covered, covered & ~grow_mask)
        )
        if (
            rule.conditions
            and meets_precision
            and target[covered].sum() >= settings.min_cover
        ):
            rules.append(rule)
            examples, target, failures = examples[~covered], target[~covered], 0
        else:
            failures += 1
    return DecisionList(tuple(rules), keep_by_default)


def _grow_rule(examples: pd.DataFrame, target: np.ndarray, max_conditions: int) -> Rule:
    conditions = []
    while target.any() and not target.all() and len(conditions) < max_conditions:
        splits = [
            _best_threshold(name, above, examples[name].to_numpy(), target)
            for name in examples
            for above in (True, False)
        ]
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = Rule((condition,)).covers(examples)
        examples, target = examples[covered], target[covered]
    return Rule(tuple(conditions))


def _best_threshold(
    name: str, above: bool, values: np.ndarray, target: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the FOIL gain and condition of the best split between two adjacent values."""
    uniques, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    if len(uniques) < 2:
        return 0.0, None
    covered = np.cumsum(counts)[:-1]
    positives = np.cumsum(np.bincount(inverse, target))[:-1]
    if above:
        covered = len(target) - covered
        positives = target.sum() - positives
    gains = positives * np.log(np.maximum(positives, 1) / covered / target.mean())
    best = gains.argmax()
    return gains[best], Condition(
        name, above, _round_between(uniques[best], uniques[best + 1])
    )


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        number for number in candidates if abs(number - midpoint) <= (high - low) / 4
    )


def _prune_rule(rule: Rule, examples: pd.DataFrame, target: np.ndarray) -> Rule:
    """Return the rule prefix with the best smoothed precision, preferring the shortest on ties."""

    def smoothed_precision(prefix: Rule) -> float:
        covered = prefix.covers(examples)
        return (target[covered].sum() + 1) / (covered.sum() + 2)

    prefixes = [Rule(rule.conditions[: end + 1]) for end in range(len(rule.conditions))]
    return max(prefixes, key=smoothed_precision, default=rule)
