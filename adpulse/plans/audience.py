"""Audience-planning jobs: app affinity, lookalike users, and reach and frequency of advertisers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.devices import primary_user_id
from adpulse.operators import audience as ops
from adpulse.plans.graph import IDENTITY_COMPONENTS_CAPPED_HUBS_SQL, identity_components_capped_hubs
from adpulse.plans.tagging import user_profiles_of
from adpulse.plans.tagging_sql import ALL_IDS, DAILY_USER_PROFILES_SQL, PRIMARY_ID
from adpulse.session import stored
from adpulse.sources.tables import ad_log

APP_AFFINITY_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, appid FROM (SELECT {PRIMARY_ID} AS user_id, appid FROM ad_log) WHERE user_id IS NOT NULL),
a AS (SELECT appid, count(*) AS users FROM u WHERE appid <> '' GROUP BY appid),
p AS (SELECT x.appid AS app_a, y.appid AS app_b, count(*) AS users_both
      FROM u x JOIN u y ON x.user_id = y.user_id AND x.appid < y.appid WHERE x.appid <> '' GROUP BY ALL HAVING count(*) >= 5)
SELECT app_a, app_b, x.users AS users_a, y.users AS users_b, users_both,
       users_both * (SELECT count(DISTINCT user_id) FROM u) / CAST(x.users * y.users AS DOUBLE) AS lift
FROM p JOIN a x ON x.appid = app_a JOIN a y ON y.appid = app_b
"""
LOOKALIKE_AUDIENCE_SQL = f"""
WITH prof AS ({DAILY_USER_PROFILES_SQL}),
unit AS (SELECT user_id, tag, weight / sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS w FROM prof),
seeds AS (SELECT DISTINCT {PRIMARY_ID} AS user_id FROM ad_log WHERE iseffective = 1 AND requestmode = 3),
centre AS (SELECT tag, sum(w) / (SELECT count(user_id) FROM seeds) AS c FROM unit SEMI JOIN seeds USING (user_id) GROUP BY tag)
SELECT user_id, coalesce(sum(w * c), 0) / (SELECT sqrt(sum(c * c)) FROM centre) AS score
FROM unit ANTI JOIN seeds USING (user_id) LEFT JOIN centre USING (tag) GROUP BY user_id
"""
ADVERTISER_REACH_FREQUENCY_SQL = f"""
WITH people AS ({IDENTITY_COMPONENTS_CAPPED_HUBS_SQL}),
shown AS (SELECT row_number() OVER () AS rn, advertisersid, {ALL_IDS} AS ids FROM ad_log WHERE iseffective = 1 AND requestmode = 2),
who AS (SELECT rn, any_value(component) AS person FROM (SELECT rn, unnest(ids) AS id FROM shown) JOIN people USING (id) GROUP BY rn),
freq AS (SELECT advertisersid, person, count(*) AS n FROM shown LEFT JOIN who USING (rn) GROUP BY ALL)
SELECT advertisersid, CAST(sum(n) AS BIGINT) AS impressions,
       CAST(coalesce(sum(n) FILTER (WHERE person IS NULL), 0) AS BIGINT) AS unidentified, count(person) AS people,
       sum(n) FILTER (WHERE person IS NOT NULL) / nullif(count(person), 0) AS avg_frequency,
       coalesce(max(n) FILTER (WHERE person IS NOT NULL), 0) AS max_frequency
FROM freq GROUP BY advertisersid
"""


def app_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of apps that share at least five users, with their lift over chance."""
    return ops.app_affinity(ad_log(spark, data_dir))


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who never clicked, scored by how closely their tags resemble the clickers'."""
    clicks = ad_log(spark, data_dir).where((F.col("iseffective") == 1) & (F.col("requestmode") == 3))
    return ops.lookalikes(stored(user_profiles_of(spark, data_dir), "profiles"), clicks.select(primary_user_id().alias("user_id")))


def advertiser_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people each advertiser reached and how often, with all device ids of a person counted as one."""
    return ops.reach_and_frequency(ad_log(spark, data_dir), identity_components_capped_hubs(spark, data_dir))
