"""Clicks against the impressions before them: attribution, bursts, and the chance of a click by exposure.

A placeholder device id can hold a large share of all events, so no step gathers a user's rows in one task. Rows are first summed up
by second, and windows over time are cut by day: rows that the next or last day needs too are copied there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.devices import primary_user_id
from adpulse.functions.text import datetime_text, second_of
from adpulse.schema import DEVICE_ID_COLUMNS
from adpulse.session import stored

IMPRESSION, CLICK = 2, 3
DAY = 86400
BLOCK = 10_000
PAIR = ["user_id", "advertisersid"]


def effective_events(log: DataFrame, *modes: int) -> DataFrame:
    """Effective impressions or clicks: user, advertiser, session, mode and second of each."""
    return log.where((F.col("iseffective") == 1) & F.col("requestmode").isin(*modes)).select(
        primary_user_id().alias("user_id"), "advertisersid", "sessionid", "requestmode", second_of(F.col("requestdate")).alias("second")
    )


def distinct_events(log: DataFrame, *modes: int) -> DataFrame:
    """``effective_events`` where rows that are equal in all columns of the log count once."""
    return effective_events(log.where((F.col("iseffective") == 1) & F.col("requestmode").isin(*modes)).distinct(), *modes)


def _day(second: Column) -> Column:
    return F.floor(second / DAY)


def attribute_clicks(log: DataFrame, most_seconds: int = DAY) -> DataFrame:
    """Each effective click with the latest impression of the same user and advertiser up to ``most_seconds`` (a day at most) before.

    Among impressions of one second the greatest session id wins. Clicks without a user, a time or such an impression have NULLs.
    """
    if not 0 <= most_seconds <= DAY:
        raise ValueError("an impression can be looked for within a day at most")
    events = stored(effective_events(log.select("iseffective", "requestmode", "advertisersid", "sessionid", "requestdate", *DEVICE_ID_COLUMNS), IMPRESSION, CLICK), "clicks")
    timed = events.where(F.col("user_id").isNotNull() & F.col("second").isNotNull())
    per_second = timed.groupBy(*PAIR, "requestmode", "second").agg(F.max("sessionid").alias("sessionid"))
    # An impression serves the clicks of its own day and of the next.
    days = F.when(F.col("requestmode") == IMPRESSION, F.array(_day(F.col("second")), _day(F.col("second")) + 1)).otherwise(F.array(_day(F.col("second"))))
    shown = F.when(F.col("requestmode") == IMPRESSION, F.struct(F.col("second").alias("at"), F.col("sessionid").alias("id")))
    so_far = Window.partitionBy(*PAIR, "day").orderBy("second", "requestmode").rowsBetween(Window.unboundedPreceding, 0)
    answers = (
        per_second.withColumn("day", F.explode(days))
        .withColumn("shown", F.last(shown, ignorenulls=True).over(so_far))
        .where((F.col("requestmode") == CLICK) & (F.col("second") - F.col("shown.at") <= most_seconds))
        .select(*PAIR, "second", F.col("shown.id").alias("impression_sessionid"), (F.col("second") - F.col("shown.at")).alias("lag_seconds"))
    )
    # Clicks that can have no answer get keys of their own, so that they don't gather in one task.
    second = F.when(F.col("user_id").isNotNull(), F.col("second"))
    clicks = events.where(F.col("requestmode") == CLICK).select(
        "sessionid", F.col("user_id").alias("user"), F.col("advertisersid").alias("advertiser"),
        F.coalesce("user_id", F.lit("")).alias("user_id"), "advertisersid", F.coalesce(second, F.least(F.xxhash64("sessionid"), F.lit(-1)) - (1 << 40)).alias("second"),
    )
    return clicks.join(answers, [*PAIR, "second"], "left").select(
        "sessionid", F.col("user").alias("user_id"), F.col("advertiser").alias("advertisersid"), "impression_sessionid", "lag_seconds"
    )


def click_bursts(log: DataFrame, span: int = 3600) -> DataFrame:
    """Each clicking user's clicks, the most of them within ``span`` seconds (a day at most), and when that burst began.

    A click that was delivered twice counts once. Of equally large bursts the earliest is given.
    """
    if not 0 <= span <= DAY:
        raise ValueError("a burst can last a day at most")
    clicks = distinct_events(log, CLICK).where(F.col("user_id").isNotNull())
    per_second = stored(clicks.groupBy("user_id", "second").agg(F.count(F.lit(1)).alias("n")), "clicks_per_second")
    totals = per_second.groupBy("user_id").agg(F.sum("n").alias("clicks"))
    # A click can end a burst that began the day before.
    began = F.array_distinct(F.array(_day(F.col("second") - span), _day(F.col("second"))))
    ahead = Window.partitionBy("user_id", "day").orderBy("second").rangeBetween(0, span)
    spans = (
        per_second.where(F.col("second").isNotNull())
        .withColumn("day", F.explode(began))
        .withColumn("together", F.sum("n").over(ahead))
        .where(F.col("day") == _day(F.col("second")))
    )
    bursts = spans.groupBy("user_id").agg(F.max(F.struct("together", (-F.col("second")).alias("back"))).alias("burst"))
    return totals.join(bursts, "user_id", "left").select(
        "user_id", "clicks", F.coalesce("burst.together", F.lit(0)).alias("burst_clicks"), datetime_text(-F.col("burst.back")).alias("burst_start")
    )


def click_chance_by_exposure(log: DataFrame) -> DataFrame:
    """The chance of a user's first click on an advertiser after each number of impressions.

    A pair of user and advertiser is at risk at ``n`` if it had ``n`` impressions up to the second of its first click (or
    ever), and ``clicked`` counts the pairs whose first click came after exactly ``n``.
    """
    events = distinct_events(log, IMPRESSION, CLICK).where(F.col("user_id").isNotNull() & F.col("second").isNotNull())
    per_second = stored(events.groupBy(*PAIR, "requestmode", "second").agg(F.count(F.lit(1)).alias("n")), "events_per_second")
    first = per_second.where(F.col("requestmode") == CLICK).groupBy(*PAIR).agg(F.min("second").alias("first_click"))
    shown = F.when((F.col("requestmode") == IMPRESSION) & (F.coalesce(F.col("second") <= F.col("first_click"), F.lit(True))), F.col("n"))
    pairs = per_second.join(first, PAIR, "left").groupBy(*PAIR).agg(
        F.coalesce(F.sum(shown), F.lit(0)).alias("n"), F.max("first_click").isNotNull().alias("clicked")
    )
    counts = pairs.groupBy("n").agg(F.count(F.lit(1)).alias("pairs"), F.count_if("clicked").alias("clicked"))
    # Different numbers are few: their sum can't exceed all impressions. All numbers between two of them have the same pairs at risk.
    falling = Window.orderBy(F.col("n").desc())
    steps = counts.select(
        "n", "clicked", F.sum("pairs").over(falling).alias("at_risk"), (F.coalesce(F.lead("n").over(falling), F.lit(-1)) + 1).alias("low")
    )
    blocks = steps.withColumn("start", F.explode(F.sequence("low", "n", F.lit(BLOCK))))
    every = blocks.withColumn("at", F.explode(F.sequence("start", F.least(F.col("start") + BLOCK - 1, "n"))))
    clicked = F.when(F.col("at") == F.col("n"), F.col("clicked")).otherwise(0)
    return every.select(F.col("at").alias("n"), "at_risk", clicked.alias("clicked"), (clicked / F.col("at_risk")).alias("click_chance"))
