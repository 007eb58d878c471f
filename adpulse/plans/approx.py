"""Approximate-aggregate jobs over the ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import approx as ops
from adpulse.operators.reach import daily_reach, reach_overlap
from adpulse.plans.tagging import stopwords
from adpulse.session import output_or_scratch
from adpulse.sources.tables import ad_log


def approx_distinct_users_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified users per app id (within a few percent)."""
    return ops.approx_distinct_users(ad_log(spark, data_dir), ["appid"])


def approx_distinct_users_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified users per province and city."""
    return ops.approx_distinct_users(ad_log(spark, data_dir), ["provincename", "cityname"])


def approx_winprice_quantiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of winning prices per channel key."""
    return ops.winprice_quantiles(ad_log(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter keywords across the whole log with their counts."""
    return ops.top_keywords(ad_log(spark, data_dir), stopwords(spark, data_dir))


def period_reach_overlap(
    spark: SparkSession,
    data_dir: str,
    first: tuple[str, str] = ("2026-06-01", "2026-06-03"),
    second: tuple[str, str] = ("2026-06-04", "2026-06-07"),
    summaries_path: str | None = None,
) -> DataFrame:
    """Estimated users of every report group in two periods, and how many of them occur in both.

    One summary for each day and group is stored at ``summaries_path`` (default: a new folder under the checkpoint
    root). ``operators.reach.reach_overlap`` answers other periods from the same summaries.
    """
    path = output_or_scratch(spark, summaries_path, "daily_reach")
    daily_reach(ad_log(spark, data_dir)).write.parquet(path)
    return reach_overlap(spark.read.parquet(path), first, second)
