"""Planning from the log: the chance to win an auction by price, and the ad requests to expect."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import hour_of
from adpulse.session import stored

CHANNEL = "adplatformkey"


def pooled(bids: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """The pool of each price, prices ascending: neighbours are pooled until the share of wins rises from pool to pool.

    Pools are numbered by their first price. Pooling in any order ends with the same pools, so parts of a
    channel can be pooled first and their pools afterwards.
    """
    firsts: list[int] = []
    sums: list[tuple[int, int]] = []
    for i, (n, won) in enumerate(zip(bids.tolist(), wins.tolist())):
        first = i
        while sums and sums[-1][1] * n >= won * sums[-1][0]:
            n, won, first = n + sums[-1][0], won + sums[-1][1], firsts.pop()
            sums.pop()
        firsts.append(first)
        sums.append((n, won))
    return np.repeat(np.array(firsts, np.int64), np.diff([*firsts, len(bids)]))


def win_chances(log: DataFrame) -> DataFrame:
    """Bids, wins and the chance to win for each channel and price; the chance never falls as the price rises.

    It is the isotonic least-squares fit to the outcomes of a channel's bids. A channel's prices are cut into ranges over many tasks.
    Only the pools of each range meet in one task: their shares of wins differ and rise, so they are far fewer than bids.
    """
    price = F.when(F.col("bidprice") == 0, F.lit(0.0)).otherwise(F.col("bidprice"))
    finite = F.abs("bidprice") < float("inf")
    won = (F.col("iswin") == 1) & (F.col("adorderid") != 0)
    made = log.where((F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("isbid") == 1) & finite)
    points = made.groupBy(CHANNEL, price.alias("bidprice")).agg(F.count(F.lit(1)).alias("bids"), F.count_if(won).alias("wins"))
    ranges = stored(points, "bid_prices").repartitionByRange(CHANNEL, "bidprice").sortWithinPartitions(CHANNEL, "bidprice")

    def pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=[CHANNEL, "bidprice", "bids", "wins"]), *batches], ignore_index=True)
        for _, part in rows.groupby(CHANNEL, dropna=False, sort=False):
            yield part.assign(pool=part["bidprice"].to_numpy()[pooled(part["bids"], part["wins"])])

    def pool_channel(pools: pd.DataFrame) -> pd.DataFrame:
        pools = pools.sort_values("pool", ignore_index=True)
        sums = pools.groupby(pooled(pools["bids"], pools["wins"]))[["bids", "wins"]].transform("sum")
        return pools[[CHANNEL, "pool"]].assign(win_chance=sums["wins"] / sums["bids"])

    kind = f"{CHANNEL} string, bidprice double, bids long, wins long, pool double"
    prices = stored(ranges.mapInPandas(pool_range, kind), "price_pools")
    pools = prices.groupBy(CHANNEL, "pool").agg(F.sum("bids").alias("bids"), F.sum("wins").alias("wins"))
    fitted = pools.groupBy(CHANNEL).applyInPandas(pool_channel, f"{CHANNEL} string, pool double, win_chance double")
    fitted = fitted.select(F.col(CHANNEL).alias("_channel"), F.col("pool").alias("_pool"), "win_chance")
    same = F.col(CHANNEL).eqNullSafe(F.col("_channel")) & (F.col("pool") == F.col("_pool"))
    return prices.join(fitted, same).select(CHANNEL, "bidprice", "bids", "wins", "win_chance")


def forecast_requests(log: DataFrame, day: dt.date, days: int = 7, prior: float = 240.0) -> DataFrame:
    """Ad requests to expect in each hour of ``day`` and province, beside the true number.

    A province's level is its mean over the full days among the ``days`` before ``day``; a day with less than half the median day's
    requests isn't full. Its spread over the hours is drawn towards that of the whole log by as much as ``prior`` requests
    weigh. Nothing is learnt from ``day`` itself or later.
    """
    start = f"{day} 00:00:00"
    requests = log.where((F.col("requestmode") == 1) & (F.col("processnode") >= 1)).select("provincename", hour_of(F.col("requestdate")).alias("hour"))
    counts = stored(requests.where(F.col("hour").isNotNull()).groupBy("provincename", "hour").agg(F.count(F.lit(1)).alias("requests")), "hourly_requests")
    past = counts.where(F.col("hour") < start).withColumn("day", F.substring("hour", 1, 10)).withColumn("of_day", F.substring("hour", 12, 2))

    recent = past.where(F.col("day") >= str(day - dt.timedelta(days)))
    # One row for each of the days.
    totals = recent.groupBy("day").agg(F.sum("requests").alias("total"))
    full = totals.join(totals.agg(F.median("total").alias("middle"))).where(F.col("total") * 2 >= F.col("middle")).select("day")
    number = full.agg(F.count(F.lit(1)).alias("full_days"))
    levels = recent.join(full, "day").groupBy("provincename").agg(F.sum("requests").alias("recent"))

    hours = past.groupBy("of_day").agg(F.sum("requests").alias("in_hour"))
    hours = hours.join(past.agg(F.sum("requests").alias("in_all"))).select("of_day", (F.col("in_hour") / F.col("in_all")).alias("usual"))
    every = F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))).alias("of_day")
    provinces = past.groupBy("provincename").agg(F.sum("requests").alias("in_province")).select("*", every)

    own, same_cell = _renamed(past.groupBy("provincename", "of_day").agg(F.sum("requests").alias("own")), "provincename", "of_day")
    levels, same_province = _renamed(levels, "provincename")
    rows = provinces.join(own, same_cell, "left").drop("_provincename", "_of_day").join(levels, same_province, "left").drop("_provincename")
    rows = rows.join(hours, "of_day", "left").join(number)
    or_zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    share = (or_zero("own") + prior * or_zero("usual")) / (F.col("in_province") + prior)
    forecast = share * or_zero("recent") / F.greatest("full_days", F.lit(1))
    rows = rows.select(F.concat(F.lit(f"{day} "), "of_day", F.lit(":00:00")).alias("hour"), "provincename", forecast.alias("forecast"))
    true, same_hour = _renamed(counts.where(F.col("hour").startswith(f"{day} ")), "provincename", "hour")
    return rows.join(true, same_hour, "left").select("hour", "provincename", "forecast", or_zero("requests").alias("requests"))


def _renamed(frame: DataFrame, *keys: str) -> tuple[DataFrame, Column]:
    """``frame`` with ``keys`` renamed, and the condition that they equal those of another frame, nulls included."""
    same = F.lit(True)
    for key in keys:
        frame = frame.withColumnRenamed(key, f"_{key}")
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return frame, same
