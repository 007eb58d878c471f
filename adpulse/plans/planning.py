"""Planning jobs: win chances by bid price, and the ad requests of the next day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import planning as ops
from adpulse.sources.tables import ad_log

FORECAST_DAY = dt.date(2026, 6, 7)

# The fit at a price is the greatest, over all ranges' lower ends, of the least mean up to any upper end.
WIN_CHANCE_CURVE_SQL = """
WITH p AS (SELECT adplatformkey, bidprice + 0.0 AS bidprice, count(*) AS bids, count(*) FILTER (WHERE iswin = 1 AND adorderid <> 0) AS wins
           FROM ad_log WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND isfinite(bidprice) GROUP BY ALL),
s AS (SELECT *, sum(bids) OVER w AS b, sum(wins) OVER w AS v FROM p WINDOW w AS (PARTITION BY adplatformkey ORDER BY bidprice)),
ends AS (SELECT l.adplatformkey, l.bidprice AS low, h.bidprice AS high, (h.v - l.v + l.wins) / (h.b - l.b + l.bids) AS mean
         FROM s l JOIN s h ON l.adplatformkey IS NOT DISTINCT FROM h.adplatformkey AND l.bidprice <= h.bidprice),
least AS (SELECT adplatformkey, high, min(mean) OVER (PARTITION BY adplatformkey, low ORDER BY high DESC) AS mean FROM ends),
fit AS (SELECT adplatformkey, high, max(mean) AS win_chance FROM least GROUP BY ALL)
SELECT p.adplatformkey, bidprice, bids, wins, win_chance
FROM p JOIN fit ON p.adplatformkey IS NOT DISTINCT FROM fit.adplatformkey AND bidprice = high
"""


def win_chance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each channel's chance of winning an auction rises with the bid price, to decide how much to bid."""
    return ops.win_chances(ad_log(spark, data_dir))


def inventory_forecast(spark: SparkSession, data_dir: str, day: dt.date = FORECAST_DAY) -> DataFrame:
    """Ad requests to expect per province and hour of ``day``, to plan how much ad space can be sold."""
    return ops.forecast_requests(ad_log(spark, data_dir), day)
