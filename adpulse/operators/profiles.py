"""The dated profile store: one tag string per (user_id, snapshot_date).

A stored ``tags`` string is ``tag:weight`` pairs joined by ','. Parsing
splits each pair at its last ':' so tags may themselves contain ':'; a pair
whose weight is not a decimal 64-bit integer is ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import bigint_or_null

_PAIR = r"(?s)^(.*):([^:]*)$"


def render_tags(pairs: Column) -> Column:
    """``array<struct<tag, weight>>`` sorted by tag, as 'tag:weight,...'."""
    return F.array_join(
        F.transform(F.array_sort(pairs), lambda s: F.concat(s["tag"], F.lit(":"), s["weight"].cast("string"))),
        ",",
    )


def snapshot_tags(store: DataFrame) -> DataFrame:
    """``(user_id, snapshot_date, tag, weight)``: stored tag strings unpacked, repeats summed."""
    pieces = store.select("user_id", "snapshot_date", F.explode(F.split("tags", ",", -1)).alias("p"))
    parsed = pieces.select(
        "user_id",
        "snapshot_date",
        F.regexp_extract("p", _PAIR, 1).alias("tag"),
        bigint_or_null(F.regexp_extract("p", _PAIR, 2)).alias("w"),
        F.col("p").contains(":").alias("has_colon"),
    ).where(F.col("has_colon") & F.col("w").isNotNull())
    return parsed.groupBy("user_id", "snapshot_date", "tag").agg(F.sum("w").alias("weight"))


def latest_snapshot(store: DataFrame, before: dt.date | None = None) -> DataFrame:
    """Each user's stored row with the greatest date (only dates before ``before`` if given).

    ``max`` over a (date, tags) struct is a partial aggregate, so a user with
    many dates never gathers them in one place.
    """
    rows = store if before is None else store.where(F.col("snapshot_date") < F.lit(before))
    latest = rows.groupBy("user_id").agg(F.max(F.struct("snapshot_date", "tags")).alias("s"))
    return latest.select("user_id", "s.snapshot_date", "s.tags")


def profile_rows(profiles: DataFrame, day: dt.date) -> DataFrame:
    """``(user_id, snapshot_date, tags)`` for day ``day`` from (user_id, tag, weight) rows."""
    grouped = profiles.groupBy("user_id").agg(F.collect_list(F.struct("tag", "weight")).alias("pairs"))
    return grouped.select("user_id", F.lit(day).alias("snapshot_date"), render_tags(F.col("pairs")).alias("tags"))


def upsert_day(store: DataFrame, profiles: DataFrame, day: dt.date) -> DataFrame:
    """The store after writing ``day``: new rows replace that day's rows of their users."""
    new_rows = profile_rows(profiles, day)
    replaced = store.where(F.col("snapshot_date") == F.lit(day)).join(
        new_rows.select("user_id"), "user_id", "left_anti"
    )
    others = store.where(F.col("snapshot_date") != F.lit(day))
    return others.unionByName(replaced).unionByName(new_rows).select("user_id", "snapshot_date", "tags")


def day_partition(store: DataFrame, profiles: DataFrame, day: dt.date) -> DataFrame:
    """Only the rows of ``day`` after the upsert: what a dynamic partition overwrite writes."""
    new_rows = profile_rows(profiles, day)
    kept = store.where(F.col("snapshot_date") == F.lit(day)).join(
        new_rows.select("user_id"), "user_id", "left_anti"
    )
    return kept.select("user_id", "snapshot_date", "tags").unionByName(new_rows)


def daily_delta(profiles: DataFrame, store: DataFrame, day: dt.date) -> DataFrame:
    """Weight changes per (user_id, tag) between new profiles and each user's last snapshot before ``day``.

    Only users with a new profile are compared; a missing weight counts 0 and
    unchanged tags are left out.
    """
    users = profiles.select("user_id").distinct()
    old_rows = latest_snapshot(store.join(users, "user_id", "left_semi"), before=day)
    old = snapshot_tags(old_rows).select("user_id", "tag", F.col("weight").alias("old_weight"))
    new = profiles.select("user_id", "tag", F.col("weight").alias("new_weight"))
    both = new.join(old, ["user_id", "tag"], "full_outer").select(
        "user_id",
        "tag",
        F.coalesce("old_weight", F.lit(0)).cast("bigint").alias("old_weight"),
        F.coalesce("new_weight", F.lit(0)).cast("bigint").alias("new_weight"),
    )
    return both.where(F.col("old_weight") != F.col("new_weight")).withColumn(
        "change", F.col("new_weight") - F.col("old_weight")
    )
