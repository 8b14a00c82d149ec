"""Quality rules with cutoffs calibrated on labelled documents to bound the false rejection rate.

Each rule has a fixed grid of cutoffs from lenient to strict. In each stratum the rules advance through their levels
together, and a level is *certified* if an exact binomial test on the stratum's good documents shows that the combined
rules reject less than the allowed rate. Testing stops at the first failure (fixed-sequence testing) and the error
probability is split across strata (Bonferroni), so all guarantees hold simultaneously, as in "Learn then Test"
(Angelopoulos et al., 2021). Each rule then uses its best certified level; relaxing a rule only lowers the risk.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.llm.frames import with_join_hint, saved, unique_column_name
from wallwalk.llm.text_stats import labelled_counts, compute_measure, text_counts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
LEVELS = 32
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """Rejects a document if the measure ``name`` exceeds a cutoff between ``lenient`` and ``strict``."""

    name: str
    lenient: float
    strict: float

    def ladder(self) -> list[float]:
        """Return the cutoff for each level. Level 0 disables the rule."""
        return [math.inf, *np.geomspace(self.lenient, self.strict, LEVELS).tolist()]


RULES = (
    Rule("symbols", 0.3, 0.01),
    Rule("exclamations", 0.3, 0.01),
    Rule("capitals", 0.8, 0.2),
    Rule("digits", 0.9, 0.25),
    Rule("doubled_words", 0.8, 0.1),
    Rule("dup_lines", 0.95, 0.4),
    Rule("word_length", 200.0, 12.0),
)


@dataclass(frozen=True)
class RiskBound:
    """With probability ``confidence``, the rules reject at most ``false_rejection`` of any stratum's good documents."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )

    def labels_needed(self, n_strata: int) -> int:
        """Return the minimum number of good documents a stratum needs to certify a level that rejects none of them."""
        return math.ceil(
            math.log((1 - self.confidence) / n_strata)
            / math.log1p(-self.false_rejection)
        )


class Calibration(NamedTuple):
    """``table`` is ``(stratum, n_good, certified_level, p_value, cutoffs)``. A null stratum marks the pooled strata."""

    table: DataFrame
    strata: Sequence[str]
    rules: Sequence[Rule]


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Return the probability of at most ``k`` successes in ``n`` trials, summing the tail until it converges."""
    if k >= n:
        return 1.0
    if k > n * p:
        return 1 - binomial_cdf(n - k - 1, n, 1 - p)
    log_comb = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    total = 0.0
    term = math.exp(log_comb + k * math.log(p) + (n - k) * math.log1p(-p))
    while total + term > total:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def calibrate_rules(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    risk: RiskBound = RiskBound(),
    rules: Sequence[Rule] = RULES,
) -> Calibration:
    """Calibrate cutoffs on all labelled documents that pass the base rules. The cutoff grids do not depend on labels.

    Null is a stratum like any other. Strata with too few good labels for their own guarantee are pooled, and the
    guarantee holds for the pool as a whole. If no level can be certified, e.g. without labels, the rules are disabled.
    """
    counts = F.col("counts")
    holdout = labelled_counts(docs, labels, _stratum(strata).alias("name")).where(
        ~_fails_base_rules(counts)
    )
    sizes = saved(
        holdout.groupBy("name").agg(F.count_if("is_good").alias("n_good")), "strata"
    )
    n_strata = sizes.count()
    large_df = sizes.where(
        F.col("n_good") >= risk.labels_needed(max(n_strata, 1))
    ).select(F.md5("name").alias("large"))
    alpha = (1 - risk.confidence) / max(min(large_df.count() + 1, n_strata), 1)

    pooled_df = holdout.join(
        with_join_hint(large_df), F.md5("name") == F.col("large"), "left"
    )
    rejection_levels = F.array(
        *(_first_rejecting_level(counts, rule) for rule in rules)
    )
    stratum = F.when(F.isnotnull("large"), F.col("name")).alias("stratum")
    # Append the first rejecting level of the combined rules after the per-rule levels.
    levels = F.posexplode(F.array_append("at", F.array_min("at"))).alias(
        "rule", "level"
    )
    exploded_df = pooled_df.withColumn("at", rejection_levels).select(
        stratum, "is_good", levels
    )
    histograms = exploded_df.groupBy("stratum", "is_good", "rule", "level").count()
    cutoffs_df = histograms.groupBy("stratum").applyInPandas(
        lambda histogram: choose_cutoffs(histogram, rules, risk.false_rejection, alpha),
        "stratum string, n_good long, certified_level int, p_value double, cutoffs array<double>",
    )
    return Calibration(saved(cutoffs_df, "cutoffs"), strata, rules)


def apply_quality_rules(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Add the ``BASE_COUNTS``, ``base_failed``, ``failed_rules`` and ``kept``, replacing columns of those names.

    Each row is evaluated independently on its full text, including duplicates and rows without an id. The base rules
    reject texts with under 20 words (including null or empty ones) or with over 30% of their words in repeated 8-word
    windows. Strata not seen during calibration use the pooled cutoffs. Empty input returns an empty result.
    """
    evaluated_df, result_col = _with_rule_results(docs, calibration)
    fields = (*BASE_COUNTS, "base_failed", "failed_rules", "kept")
    return evaluated_df.withColumns(
        {name: F.col(result_col)[name] for name in fields}
    ).drop(result_col)


def drop_rule_failures(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Return the rows that :func:`apply_quality_rules` marks as ``kept``, with the input columns unchanged."""
    evaluated_df, result_col = _with_rule_results(docs, calibration)
    return evaluated_df.where(F.col(result_col)["kept"]).drop(result_col)


def _stratum(strata: Sequence[str]) -> Column:
    return F.to_json(
        F.array(*(F.col(name).cast("string") for name in strata)).cast("array<string>")
    )


def _fails_base_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _first_rejecting_level(counts: Column, rule: Rule) -> Column:
    return F.size(
        F.filter(
            F.lit(np.array(rule.ladder())),
            lambda cutoff: compute_measure(counts, rule.name) <= cutoff,
        )
    )


def choose_cutoffs(
    histogram: pd.DataFrame, rules: Sequence[Rule], allowed: float, error: float
) -> pd.DataFrame:
    """Compute one stratum's calibration row from its histogram of documents by first rejecting level."""
    level_counts = np.zeros((2, len(rules) + 1, LEVELS + 2), np.int64)
    level_counts[
        histogram["is_good"].astype(int), histogram["rule"], histogram["level"]
    ] = histogram["count"]
    bad_rejected, good_rejected = level_counts.cumsum(axis=2)
    n_good = int(good_rejected[-1, -1])
    p_values = [
        0.0,
        *(
            binomial_cdf(int(n_rejected), n_good, allowed)
            for n_rejected in good_rejected[-1, 1:]
        ),
    ]
    certified_level = (
        next(level for level, p_value in enumerate(p_values) if p_value > error) - 1
    )

    cutoffs = []
    for rule, gains in zip(
        rules, (bad_rejected - good_rejected)[:, : certified_level + 1]
    ):
        best_levels = np.flatnonzero(gains == gains.max())
        # Break ties with the middle level to keep a margin from both the good and the bad documents.
        cutoffs.append(rule.ladder()[best_levels[len(best_levels) // 2]])
    row = (
        histogram["stratum"].iloc[0],
        n_good,
        certified_level,
        p_values[certified_level],
        cutoffs,
    )
    return pd.DataFrame(
        [row], columns=["stratum", "n_good", "certified_level", "p_value", "cutoffs"]
    )


def _with_rule_results(
    docs: DataFrame, calibration: Calibration
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added struct column of rule results, and that column's name."""
    table, strata, rules = calibration
    key_col, cutoffs_col, result_col = (
        unique_column_name(docs, name) for name in ("_stratum", "_cutoffs", "_verdict")
    )
    pooled_row = table.where("stratum IS NULL").first()
    cutoffs = F.coalesce(
        cutoffs_col,
        F.lit(
            np.array(pooled_row["cutoffs"] if pooled_row else [math.inf] * len(rules))
        ),
    )
    cutoffs_df = with_join_hint(
        table.select(
            F.md5("stratum").alias(key_col), F.col("cutoffs").alias(cutoffs_col)
        )
    )

    counts = F.col(result_col)
    failures = (
        F.when(compute_measure(counts, rule.name) > cutoffs[i], rule.name)
        for i, rule in enumerate(rules)
    )
    failed_rules = F.array_compact(F.array(*failures))
    result_struct = F.struct(
        *(counts[name].alias(name) for name in BASE_COUNTS),
        _fails_base_rules(counts).alias("base_failed"),
        failed_rules.alias("failed_rules"),
        (~_fails_base_rules(counts) & (F.size(failed_rules) == 0)).alias("kept"),
    )
    counts_df = docs.withColumn(result_col, text_counts("text"))
    joined_df = counts_df.join(
        cutoffs_df, F.md5(_stratum(strata)) == F.col(key_col), "left"
    )
    return (
        joined_df.withColumn(result_col, result_struct).drop(key_col, cutoffs_col),
        result_col,
    )
