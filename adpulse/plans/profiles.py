"""Profile-store jobs: write today's profiles, read the latest, diff against it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import profiles as ops
from adpulse.plans.geo import BUILD_BUSINESS_AREA_DICTIONARY_SQL, build_business_area_dictionary
from adpulse.plans.tagging import DAILY_USER_PROFILES_SQL, user_profiles_of
from adpulse.session import output_or_scratch, scratch_path, stored
from adpulse.sinks import profile_store
from adpulse.sources.tables import read_table

RUN_DAY = dt.date(2026, 6, 7)

PROFILE_SNAPSHOT_TAGS_SQL = r"""
SELECT user_id, snapshot_date, tag, sum(w) AS weight FROM (
  SELECT user_id, snapshot_date,
         regexp_extract(p, '(?s)^(.*):([^:]*)$', 1) AS tag,
         CASE WHEN regexp_matches(regexp_extract(p, '(?s)^(.*):([^:]*)$', 2), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_extract(p, '(?s)^(.*):([^:]*)$', 2) AS BIGINT) END AS w,
         contains(p, ':') AS has_colon
  FROM (SELECT user_id, snapshot_date, unnest(string_split(tags, ',')) AS p FROM profile_snapshots))
WHERE has_colon AND w IS NOT NULL
GROUP BY user_id, snapshot_date, tag
"""
PROFILE_LATEST_SNAPSHOT_SQL = """
SELECT user_id, snapshot_date, tags FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC, tags DESC) AS rn
  FROM profile_snapshots) WHERE rn = 1
"""


def _store(spark: SparkSession, data_dir: str, store_path: str | None) -> DataFrame:
    if store_path:
        return profile_store.read_store(spark, store_path)
    return read_table(spark, data_dir, "profile_snapshots").select("user_id", "snapshot_date", "tags")


def profile_snapshot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tag strings unpacked into (user_id, snapshot_date, tag, weight)."""
    return ops.snapshot_tags(_store(spark, data_dir, None))


def profile_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most recent stored profile row."""
    return ops.latest_snapshot(_store(spark, data_dir, None))


def profile_snapshot_write(
    spark: SparkSession, data_dir: str, store_path: str | None = None, day: dt.date = RUN_DAY
) -> DataFrame:
    """Store today's profiles as day ``day`` and return the whole store after the write.

    The store at ``store_path`` is created if missing, and only its ``day``
    partition is rewritten, so a rerun leaves it unchanged. Without
    ``store_path`` a new store is started in the checkpoint folder from the
    folder's ``profile_snapshots`` table.
    """
    profiles = user_profiles_of(spark, data_dir)
    if store_path is None:
        store_path = scratch_path(spark, "profile_store")
        _store(spark, data_dir, None).write.partitionBy("snapshot_date").parquet(store_path)
    profile_store.write_day(spark, store_path, profiles, day)
    return profile_store.read_store(spark, store_path)


def profile_daily_delta(spark: SparkSession, data_dir: str, day: dt.date = RUN_DAY) -> DataFrame:
    """Tag weight changes between today's profiles and each user's last snapshot before ``day``."""
    return ops.daily_delta(stored(user_profiles_of(spark, data_dir), "profiles"), _store(spark, data_dir, None), day)


def area_refresh_user_profiles(spark: SparkSession, data_dir: str, areas_path: str | None = None) -> DataFrame:
    """User profiles whose area tags come from a dictionary that this run refreshes from the geocoder answers.

    The new dictionary is written to ``areas_path`` (default: a new folder
    under the checkpoint root), and the events are tagged from that copy.
    """
    path = output_or_scratch(spark, areas_path, "business_areas")
    build_business_area_dictionary(spark, data_dir, output_path=path)
    return user_profiles_of(spark, data_dir, areas_path=path)


AREA_REFRESH_USER_PROFILES_SQL = DAILY_USER_PROFILES_SQL.replace(
    "LEFT JOIN business_areas b", f"LEFT JOIN ({BUILD_BUSINESS_AREA_DICTIONARY_SQL}) b"
)


def _new_profiles_cte() -> str:
    return f"prof AS ({DAILY_USER_PROFILES_SQL})"


_DAY = f"DATE '{RUN_DAY.isoformat()}'"
PROFILE_SNAPSHOT_WRITE_SQL = f"""
WITH {_new_profiles_cte()},
new_rows AS (
  SELECT user_id, {_DAY} AS snapshot_date,
         string_agg(tag || ':' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags
  FROM prof GROUP BY user_id)
SELECT user_id, snapshot_date, tags FROM profile_snapshots
WHERE NOT (snapshot_date = {_DAY} AND user_id IN (SELECT user_id FROM new_rows))
UNION ALL SELECT user_id, snapshot_date, tags FROM new_rows
"""
PROFILE_DAILY_DELTA_SQL = f"""
WITH {_new_profiles_cte()},
old_row AS (
  SELECT user_id, snapshot_date, tags FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC) AS rn
    FROM profile_snapshots
    WHERE snapshot_date < {_DAY} AND user_id IN (SELECT user_id FROM prof)) WHERE rn = 1),
old AS (
  SELECT user_id, tag, CAST(sum(weight) AS BIGINT) AS weight FROM (
    {PROFILE_SNAPSHOT_TAGS_SQL.replace('FROM profile_snapshots', 'FROM old_row')}) GROUP BY user_id, tag)
SELECT coalesce(n.user_id, o.user_id) AS user_id, coalesce(n.tag, o.tag) AS tag,
       coalesce(o.weight, 0) AS old_weight, CAST(coalesce(n.weight, 0) AS BIGINT) AS new_weight,
       CAST(coalesce(n.weight, 0) - coalesce(o.weight, 0) AS BIGINT) AS change
FROM prof n FULL OUTER JOIN old o ON n.user_id = o.user_id AND n.tag = o.tag
WHERE coalesce(o.weight, 0) <> coalesce(n.weight, 0)
"""
