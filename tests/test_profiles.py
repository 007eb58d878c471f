"""Profile store: unpacking, latest rows, the day upsert and the daily delta."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from adpulse.operators import profiles as ops
from adpulse.plans import profiles as jobs
from adpulse.plans.tagging import user_profiles_of
from tests.compare import assert_same_rows

D = dt.date(2026, 6, 7)


def test_snapshot_tags_matches_sql(spark, data_dir, odd_dir):
    for d in (data_dir, odd_dir):
        assert_same_rows(jobs.profile_snapshot_tags(spark, d), d, jobs.PROFILE_SNAPSHOT_TAGS_SQL)


def test_latest_matches_sql(spark, data_dir, odd_dir):
    for d in (data_dir, odd_dir):
        assert_same_rows(jobs.profile_latest_snapshot(spark, d), d, jobs.PROFILE_LATEST_SNAPSHOT_SQL)


def test_tag_string_parsing(spark):
    # A made-up stored tag string with deliberately malformed pairs.
    store = spark.createDataFrame(
        [("u", D, "a:1,b c:2,a:3,x:y:4,bad,n:1.5,:7,z:+2,w:99999999999999999999,")],
        "user_id string, snapshot_date date, tags string",
    )
    got = {r["tag"]: r["weight"] for r in ops.snapshot_tags(store).collect()}
    assert got == {"a": 4, "b c": 2, "x:y": 4, "": 7, "z": 2}


def _store(spark, rows):
    return spark.createDataFrame(rows, "user_id string, snapshot_date date, tags string")


def test_upsert_replaces_only_the_day(spark):
    store = _store(spark, [("u1", D, "old:1"), ("u2", D, ""), ("u1", dt.date(2026, 6, 1), "k:2")])
    prof = spark.createDataFrame([("u1", "b", 2), ("u1", "a", 1), ("u3", "c", 5)], "user_id string, tag string, weight bigint")
    got = sorted(tuple(r) for r in ops.upsert_day(store, prof, D).collect())
    assert got == [("u1", dt.date(2026, 6, 1), "k:2"), ("u1", D, "a:1,b:2"), ("u2", D, ""), ("u3", D, "c:5")]


def test_store_write_is_idempotent_and_partitioned(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    first = jobs.profile_snapshot_write(spark, small_dir, store_path=path)
    a = sorted(tuple(r) for r in first.collect())
    assert os.path.isdir(os.path.join(path, f"snapshot_date={D.isoformat()}"))
    b = sorted(tuple(r) for r in jobs.profile_snapshot_write(spark, small_dir, store_path=path).collect())
    assert a == b and len(a) == user_profiles_of(spark, small_dir).select("user_id").distinct().count()


def test_write_keeps_other_days(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    seed = _store(spark, [("zz", dt.date(2026, 6, 1), "k:1"), ("zz", D, "")])
    seed.write.partitionBy("snapshot_date").parquet(path)
    out = jobs.profile_snapshot_write(spark, small_dir, store_path=path)
    rows = {(r["user_id"], r["snapshot_date"]): r["tags"] for r in out.collect()}
    assert rows[("zz", dt.date(2026, 6, 1))] == "k:1" and rows[("zz", D)] == ""


def test_whole_store_result(spark, data_dir):
    out = jobs.profile_snapshot_write(spark, data_dir)
    assert out.groupBy("user_id", "snapshot_date").count().where("count > 1").count() == 0
    store = spark.read.parquet(os.path.join(data_dir, "profile_snapshots.parquet"))
    users = user_profiles_of(spark, data_dir).select("user_id").distinct()
    untouched = store.join(users, "user_id", "left_anti")
    assert untouched.exceptAll(out).count() == 0


def test_delta_hand_worked(spark):
    store = _store(spark, [("u", dt.date(2026, 6, 1), "a:1,b:2"), ("u", dt.date(2026, 6, 3), "a:2,c:1,a:1"),
                           ("u", D, "zzz:9"), ("v", dt.date(2026, 6, 1), "a:1")])
    prof = spark.createDataFrame([("u", "a", 3), ("u", "b", 1), ("w", "a", 1)], "user_id string, tag string, weight bigint")
    got = sorted(tuple(r) for r in ops.daily_delta(prof, store, D).collect())
    assert got == [("u", "b", 0, 1, 1), ("u", "c", 1, 0, -1), ("w", "a", 0, 1, 1)]


def test_delta_runs(spark, data_dir):
    df = jobs.profile_daily_delta(spark, data_dir)
    assert df.count() > 0 and df.where(F.col("change") == 0).count() == 0


def test_write_and_delta_match_sql(spark, data_dir):
    assert_same_rows(jobs.profile_snapshot_write(spark, data_dir), data_dir, jobs.PROFILE_SNAPSHOT_WRITE_SQL)
    assert_same_rows(jobs.profile_daily_delta(spark, data_dir), data_dir, jobs.PROFILE_DAILY_DELTA_SQL)
