"""Document quality from a classifier and from the sites that documents come from.

A logistic classifier reads the form of each text. Its evidence is gathered for each
site and each section of a site, and hierarchical empirical Bayes shrinks sections with few
documents towards their site, and sites towards the whole corpus. The section's
posterior then serves as the prior of its documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import stored
from adpulse.llm.text_stats import text_stats

SHARES = {
    "n_symbols": "n_words", "n_marked_words": "n_words", "n_repeat_words": "n_words", "n_short_words": "n_words", "n_distinct_words": "n_words",
    "n_upper": "n_letters", "n_dup_lines": "n_lines", "n_ended_lines": "n_lines", "n_digits": "word_chars",
}


def _features() -> list[Column]:
    shares = [F.least(F.col(a) / F.greatest(F.col(b), F.lit(1)), F.lit(2.0)) for a, b in SHARES.items()]
    length = F.log1p(F.col("n_words").cast("double"))
    return [*shares, length, F.least(F.col("word_chars") / F.greatest("n_words", F.lit(1)), F.lit(20.0)) / 5]


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the intercept, which isn't penalised."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([penalty] * features.shape[1] + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior of a level counts for: few if its groups differ, many if they don't."""
    row = groups.agg(F.sum("n"), F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2)), F.count(F.lit(1))).first()
    if not row[0] or not 0 < mean < 1:
        return 10.0
    between = row[1] / row[0] - mean * (1 - mean) * row[2] / row[0]
    return float(np.clip(mean * (1 - mean) / max(between, 1e-9) - 1, 1.0, 1000.0))


def _named(docs: DataFrame, site: Column, section: Column, *more: Column) -> DataFrame:
    """``more`` columns with the site, section and text of each row; null is empty."""
    named = {"site": site, "section": section, "text": F.col("text")}
    return docs.select(*more, *(F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in named.items()))


class QualityModel:
    """A fitted classifier and the priors of sites and sections, which judge any texts from the same sites."""

    def __init__(self, stats: DataFrame, labels: DataFrame, least: float, most_labels: int):
        self.least = least
        known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other")
        chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
        sample = stats.select("doc_id", "features").join(chosen, "doc_id").select("features", "label").toPandas()
        weights = [0.0] * (len(SHARES) + 3)
        if sample["label"].nunique() == 2:
            weights = [float(w) for w in fit_logistic(np.stack(sample["features"].to_list()), sample["label"].to_numpy(float))]
        odds = F.lit(weights[-1])
        for i, w in enumerate(weights[:-1]):
            odds = odds + F.col("features")[i] * w
        self.text_quality = 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(12.0)), F.lit(-12.0))))

        scored = stats.select("site", "section", self.text_quality.alias("text_quality"))
        sections = stored(scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("text_quality").alias("good")), "section-evidence")
        sites = stored(sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), "site-evidence")
        total = sites.agg(F.sum("good") / F.sum("n")).first()[0]
        self.mean = 0.5 if total is None else min(max(float(total), 1e-6), 1 - 1e-6)
        of_site, of_section = _strength(sites, self.mean), _strength(sections, self.mean)
        sites = sites.select("site", ((F.col("good") + of_site * self.mean) / (F.col("n") + of_site)).alias("site_quality"))
        priors = sections.join(sites, "site").select("site", "section", "site_quality", ((F.col("good") + of_section * F.col("site_quality")) / (F.col("n") + of_section)).alias("section_quality"))
        # Stored before joins, so that a site with very many documents can be split over tasks.
        self.priors = stored(priors, "section-priors")

    def judge(self, stats: DataFrame) -> DataFrame:
        """``stats`` with text_quality, site_quality, section_quality, quality and accepted instead of its features."""
        log_odds = lambda p: F.log(p / (1 - p))
        inside = F.greatest(F.least(F.col("section_quality"), F.lit(1 - 1e-6)), F.lit(1e-6))
        evidence = log_odds(F.col("text_quality")) + log_odds(inside) - log_odds(F.lit(self.mean))
        scored = stats.withColumn("text_quality", self.text_quality).drop("features").join(self.priors, ["site", "section"])
        return scored.withColumn("quality", 1 / (1 + F.exp(-evidence))).withColumn("accepted", F.col("quality") >= self.least)


def _features_of(docs: DataFrame, site: Column, section: Column, *more: Column) -> DataFrame:
    named = _named(docs, site, section, *more)
    keep = [c for c in named.columns if c != "text"]
    return text_stats(named, keep).select(*keep, F.array(*_features()).alias("features"))


def _fitted(docs: DataFrame, labels: DataFrame, site: Column, section: Column, least: float, most_labels: int) -> tuple[QualityModel, DataFrame]:
    text_key = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    stats = stored(_features_of(docs, site, section, F.col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key")), "quality-features")
    return QualityModel(stats, labels, least, most_labels), stats


def score_quality(docs: DataFrame, labels: DataFrame, site: Column, section: Column, least: float = 0.5, most_labels: int = 50_000) -> DataFrame:
    """(doc_id, text_key, site, section, text_quality, site_quality, section_quality, quality, accepted), one row for each input row.

    text_key is a hash of the text. Other columns are ignored.

    ``labels`` has (doc_id, quality 0 or 1). The classifier is fitted on at most ``most_labels`` labelled documents, picked by
    hash; evidence for sites and sections comes from all documents. Null sites or sections form a group of their own. A
    null text counts as empty. Rows with a null or contradictory label are not learnt from; without two kinds of label every
    text gets the evidence 0.5.
    """
    model, stats = _fitted(docs, labels, site, section, least, most_labels)
    found = ["text_quality", "site_quality", "section_quality", "quality", "accepted"]
    return model.judge(stats).select("doc_id", "text_key", "site", "section", *found)


def keep_accepted(docs: DataFrame, labels: DataFrame, site: Column, section: Column, least: float = 0.5, most_labels: int = 50_000) -> DataFrame:
    """``docs`` without the rows that ``score_quality`` rejects. All columns stay.

    Rows are judged in a second pass over the texts, so that no text is shuffled to meet its verdict.
    """
    model, _ = _fitted(docs, labels, site, section, least, most_labels)
    stats = _features_of(docs, site, section, F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return model.judge(stats).where("accepted").select("row.*")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of ``documents``, with their source as the site and the language as its section; see ``score_quality``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), F.col("source"), F.col("lang"))
