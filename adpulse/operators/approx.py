"""Approximate aggregates: distinct users, price quantiles and heavy-hitter keywords.

Distinct users use DataSketches HLL sketches (``hll_sketch_agg``), which
count small groups as exact coupon lists and switch to HLL registers as they
grow; quantiles
use Greenwald-Khanna sketches (``percentile_approx``); both merge partial
sketches per partition, so one shuffle carries a fixed-size sketch per group
and partition whatever the group sizes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.devices import primary_user_id
from adpulse.operators.tagging import keyword_frequency
from adpulse.session import stored

# log2 of the distinct-count sketch's register count: 2^14 registers give
# about 0.8% relative standard error, so a 5% bound holds with a wide margin.
DISTINCT_LG_K = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_users(log: DataFrame, keys: list[str], lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per key: estimated distinct primary user ids (NULL ids not counted) and exact rows."""
    users = log.select(*keys, primary_user_id().alias("user_id"))
    return users.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def winprice_quantiles(log: DataFrame, key: str = "adplatformkey", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key: count and approximate median, p90 and p99 of positive, non-NaN win prices."""
    prices = log.select(key, "winprice").where(
        F.col("winprice").isNotNull() & ~F.isnan("winprice") & (F.col("winprice") > 0)
    )
    q = prices.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("winprice", QUANTILES, accuracy).alias("q"),
    )
    return q.select(key, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def top_keywords(log: DataFrame, stopwords: DataFrame, max_rows: int = 100, floor_share: float = 0.005) -> DataFrame:
    """Heavy-hitter keywords: at most ``max_rows`` with counts, none below ``floor_share`` of all pieces.

    Counts are exact per keyword (partially aggregated before the shuffle) and
    stored once; the total N is one scalar aggregate over them, and the final top-k runs as a
    per-partition top-k followed by a merge.
    """
    counts = stored(keyword_frequency(log, stopwords).select("keyword", "occurrences"), "keyword_counts")
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return (
        counts.where(F.col("occurrences") >= F.lit(floor_share * total))
        .orderBy(F.col("occurrences").desc(), F.col("keyword"))
        .limit(max_rows)
        .select("keyword", F.col("occurrences").alias("occurrences_estimate"))
    )
