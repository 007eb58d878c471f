"""Reach from stored daily summaries: theta sketches of the users of each day and group.

A sketch keeps the smallest hashes of the users it saw, so that sketches of several days unite without counting a user
twice, and two periods can be intersected. Any two periods are answered from the summaries, without the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.devices import primary_user_id
from adpulse.functions.text import day_of
from adpulse.operators.reports import DIMENSIONS
from adpulse.schema import DEVICE_ID_COLUMNS

#: Binary logarithm of the hashes kept: 2^14 give a relative standard error of 0.8 %.
SKETCH_LG_K = 14
GROUP = ["dimension", "key1", "key2"]


def daily_reach(log: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """A sketch of the users of each day, for every group of the seven report dimensions: (day, dimension, key1, key2, users)."""
    entries = [
        F.struct(F.lit(name).alias("dimension"), F.col(keys[0]).cast("string").alias("key1"), (F.col(keys[1]) if keys[1:] else F.lit(None)).cast("string").alias("key2"))
        for name, keys in DIMENSIONS.items()
    ]
    inputs = sorted({key for keys in DIMENSIONS.values() for key in keys})
    users = log.select(*inputs, "requestdate", *DEVICE_ID_COLUMNS).select(*inputs, day_of(F.col("requestdate")).alias("day"), primary_user_id().alias("user_id"))
    seen = users.where(F.col("day").isNotNull() & F.col("user_id").isNotNull())
    return seen.select("day", "user_id", F.inline(F.array(*entries))).groupBy("day", *GROUP).agg(F.theta_sketch_agg("user_id", lg_k).alias("users"))


def reach_overlap(summaries: DataFrame, first: tuple[str, str], second: tuple[str, str], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated users of each group in two periods (first and last day, both included) and of those in both."""
    names = {"first": F.col("day").between(*first), "second": F.col("day").between(*second)}
    periods = summaries.where(names["first"] | names["second"]).groupBy(*GROUP).agg(
        *(F.theta_union_agg(F.when(inside, F.col("users")), lg_k).alias(name) for name, inside in names.items())
    )
    count = lambda sketch, name: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias(name)
    return periods.select(*GROUP, count("first", "first_users"), count("second", "second_users"), count(F.theta_intersection("first", "second"), "both_users"))
