"""Text quality by weak supervision: rules vote or abstain, and their accuracies are learnt without labels."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import stored
from adpulse.llm.text_stats import text_stats


#: Each rule's share as two counts, the value up to which it votes good, and the value from which it votes bad. Between them it abstains.
#: Where good is the larger value, a high share is good.
RULES: dict[str, tuple[str, str, float, float]] = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.2),
    "marked_words": ("n_marked_words", "n_words", 0.03, 0.15),
    "repeated_words": ("n_repeat_words", "n_words", 0.05, 0.2),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.3),
    "capitals": ("n_upper", "n_letters", 0.08, 0.3),
    "short_words": ("n_short_words", "n_words", 0.2, 0.12),
    "ended_lines": ("n_ended_lines", "n_lines", 0.95, 0.7),
    "distinct_words": ("n_distinct_words", "n_words", 0.5, 0.25),
}


def _vote(part: str, whole: str, good: float, bad: float) -> Column:
    """1 for good, 0 for bad, 2 for no vote."""
    share = F.col(part) / F.greatest(F.col(whole), F.lit(1))
    is_good, is_bad = (share <= good, share >= bad) if good < bad else (share >= good, share <= bad)
    return F.when(is_good, 1).when(is_bad, 0).otherwise(2)


def fit_votes(votes: np.ndarray, weights: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, float]:
    """Expectation-maximisation over vote patterns (rows of 0 bad, 1 good, 2 abstain) and their counts.

    Returns the probability of each vote of each rule given a bad or good text, and the share of good texts. The
    start is the majority vote, which also fixes which class is the good one.
    """
    seen = np.stack([votes == v for v in range(3)], axis=2).astype(float)
    good = (1 + seen[:, :, 1].sum(1)) / (2 + seen[:, :, :2].sum((1, 2)))
    chances, prior = np.full((2, votes.shape[1], 3), 1 / 3), 0.5
    for _ in range(rounds):
        by_class = np.stack([1 - good, good]) * weights
        prior = (by_class[1].sum() + 1) / (weights.sum() + 2)
        chances = np.einsum("cp,prv->crv", by_class, seen) + 1
        chances /= chances.sum(2, keepdims=True)
        odds = np.einsum("prv,crv->cp", seen, np.log(chances))
        moved = 1 / (1 + np.exp(np.clip(odds[0] - odds[1] - math.log(prior / (1 - prior)), -500, 500)))
        if np.abs(moved - good).max() < 1e-9:
            break
        good = moved
    return chances, prior


def judge_quality(docs: DataFrame, least: float = 0.2) -> DataFrame:
    """Judge each text by the posterior probability that it is good, given the votes of ``RULES``.

    Returns (doc_id, the counts of ``text_stats``, base_failed, quality, kept), one row for each input row. Texts
    with under ten words, or with over a fifth of their words in repeated five-word windows, fail outright. A null text
    has no words. Only the counts of vote patterns reach the driver: at most three to the power of the number of rules.
    Votes of texts that fail outright for their length are not learnt from.
    """
    stats = stored(text_stats(docs, ["doc_id"]), "text-stats")
    votes = [_vote(*rule).alias(name) for name, rule in RULES.items()]
    judged = stats.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    patterns = judged.where("n_words >= 10").groupBy(*votes).count().collect()
    if patterns:
        table = np.array([list(row) for row in patterns])
        chances, prior = fit_votes(table[:, :-1], table[:, -1])
    else:
        chances, prior = np.full((2, len(RULES), 3), 1 / 3), 0.5
    weight = np.log(chances[1]) - np.log(chances[0])
    odds = F.lit(math.log(prior / (1 - prior)))
    for vote, of_vote in zip(votes, weight.tolist()):
        odds = odds + F.element_at(F.array(*map(F.lit, of_vote)), vote + 1)
    judged = judged.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly supervised quality of ``documents``; see ``judge_quality``."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet")).select(*columns)
