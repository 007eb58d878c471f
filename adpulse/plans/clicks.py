"""Click jobs: attribution to impressions, burst audit, and click chance by exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import clicks as ops
from adpulse.plans.tagging_sql import PRIMARY_ID
from adpulse.sources.tables import ad_log

_EXACT = "regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
_SECOND = f"CASE WHEN {_EXACT} THEN CAST(epoch(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END"
_EVENTS = f"SELECT {PRIMARY_ID} AS user_id, advertisersid, sessionid, requestmode, {_SECOND} AS t"

CLICK_ATTRIBUTION_SQL = f"""
WITH ev AS (SELECT row_number() OVER () AS rn, * FROM ({_EVENTS} FROM ad_log WHERE iseffective = 1))
SELECT c.sessionid, c.user_id, c.advertisersid,
       arg_max(i.sessionid, (i.t, i.sessionid)) AS impression_sessionid, c.t - max(i.t) AS lag_seconds
FROM ev c LEFT JOIN ev i
  ON i.requestmode = 2 AND i.user_id = c.user_id AND i.advertisersid = c.advertisersid AND c.t - i.t BETWEEN 0 AND 86400
WHERE c.requestmode = 3 GROUP BY c.rn, c.sessionid, c.user_id, c.advertisersid, c.t
"""
CLICK_BURST_AUDIT_SQL = f"""
WITH ev AS ({_EVENTS} FROM (SELECT DISTINCT * FROM ad_log WHERE iseffective = 1 AND requestmode = 3)),
spans AS (SELECT a.user_id, a.t, count(*) AS n
          FROM (SELECT DISTINCT user_id, t FROM ev) a JOIN ev b ON a.user_id = b.user_id AND b.t - a.t BETWEEN 0 AND 3600
          GROUP BY a.user_id, a.t),
best AS (SELECT user_id, max(n) AS n, arg_min(t, (-n, t)) AS t FROM spans GROUP BY user_id)
SELECT e.user_id, count(*) AS clicks, coalesce(any_value(b.n), 0) AS burst_clicks,
       strftime(make_timestamp(any_value(b.t) * 1000000), '%Y-%m-%d %H:%M:%S') AS burst_start
FROM ev e LEFT JOIN best b USING (user_id) WHERE e.user_id IS NOT NULL GROUP BY e.user_id
"""
CLICK_CHANCE_BY_EXPOSURE_SQL = f"""
WITH ev AS (SELECT * FROM ({_EVENTS} FROM (SELECT DISTINCT * FROM ad_log WHERE iseffective = 1 AND requestmode IN (2, 3)))
            WHERE user_id IS NOT NULL AND t IS NOT NULL),
first AS (SELECT user_id, advertisersid, min(t) FILTER (WHERE requestmode = 3) AS c FROM ev GROUP BY ALL),
pairs AS (SELECT f.user_id, f.advertisersid, f.c IS NOT NULL AS clicked,
                 count(*) FILTER (WHERE e.requestmode = 2 AND (f.c IS NULL OR e.t <= f.c)) AS n
          FROM first f JOIN ev e USING (user_id, advertisersid) GROUP BY ALL)
SELECT r.n, count(*) FILTER (WHERE p.n >= r.n) AS at_risk, count(*) FILTER (WHERE p.n = r.n AND p.clicked) AS clicked,
       count(*) FILTER (WHERE p.n = r.n AND p.clicked) / count(*) FILTER (WHERE p.n >= r.n) AS click_chance
FROM (SELECT unnest(range(0, (SELECT max(n) + 1 FROM pairs))) AS n) r CROSS JOIN pairs p GROUP BY r.n
"""


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click credited to the latest impression within the day before."""
    return ops.attribute_clicks(ad_log(spark, data_dir))


def click_burst_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The densest hour of each user's clicks, to find automated clicking."""
    return ops.click_bursts(ad_log(spark, data_dir))


def click_chance_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of a first click after each number of impressions, to set a frequency cap."""
    return ops.click_chance_by_exposure(ad_log(spark, data_dir))
