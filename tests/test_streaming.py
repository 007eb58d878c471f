"""Streaming jobs: results after restarts equal the batch jobs over the same rows."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from adpulse.plans import profiles, reports
from adpulse.streaming import jobs
from tests.compare import assert_same_rows, normalized_rows


def _split_log(spark, src_dir, dest, parts=3):
    log = spark.read.parquet(os.path.join(src_dir, "ad_log.parquet")).withColumn(
        "_part", F.pmod(F.xxhash64("sessionid", "requestdate", "keywords"), F.lit(parts))
    )
    for p in range(parts):
        yield lambda p=p: log.where(F.col("_part") == p).drop("_part").write.mode("overwrite").parquet(
            os.path.join(dest, f"batch{p}")
        )


def _rows(df):
    return normalized_rows(df)


def test_stream_kpi_by_app_survives_restarts(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for add in _split_log(spark, small_dir, src):
        add()
        result = jobs.stream_kpi_by_app(spark, small_dir, log_path=src + "/*", output_path=out, checkpoint_location=ckpt)
    again = jobs.stream_kpi_by_app(spark, small_dir, log_path=src + "/*", output_path=out, checkpoint_location=ckpt)
    assert _rows(result) == _rows(again) == _rows(reports.app_kpi_report(spark, small_dir))


def test_stream_kpi_by_app_query_matches_sql(spark, small_dir):
    assert_same_rows(jobs.stream_kpi_by_app(spark, small_dir), small_dir, reports.KPI_BY_APP_SQL)


HOURLY_SQL = jobs.STREAM_HOURLY_REGION_COUNTS_SQL


def test_stream_hourly_counts(spark, small_dir, scratch_dir):
    assert_same_rows(jobs.stream_hourly_region_counts(spark, small_dir), small_dir, HOURLY_SQL)
    src = os.path.join(scratch_dir, "incoming")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for add in _split_log(spark, small_dir, src):
        add()
        result = jobs.stream_hourly_region_counts(
            spark, small_dir, log_path=src + "/*", output_path=out, checkpoint_location=ckpt
        )
    assert_same_rows(result, small_dir, HOURLY_SQL)


@pytest.mark.parametrize("compact_every", [1, 50])
def test_stream_profile_upsert_matches_batch_write(spark, small_dir, scratch_dir, compact_every):
    store = os.path.join(scratch_dir, "store")
    seed = spark.read.parquet(os.path.join(small_dir, "profile_snapshots.parquet"))
    seed.write.partitionBy("snapshot_date").parquet(store)
    src = os.path.join(scratch_dir, "incoming")
    ckpt = os.path.join(scratch_dir, "ckpt")
    for add in _split_log(spark, small_dir, src):
        add()
        result = jobs.stream_profile_upsert(spark, small_dir, log_path=src + "/*", store_path=store,
                                            checkpoint_location=ckpt, compact_every=compact_every)
    assert _rows(result) == _rows(profiles.profile_snapshot_write(spark, small_dir))


def test_streams_on_odd_rows(spark, odd_dir):
    assert_same_rows(jobs.stream_kpi_by_app(spark, odd_dir), odd_dir, reports.KPI_BY_APP_SQL)
    assert_same_rows(jobs.stream_hourly_region_counts(spark, odd_dir), odd_dir, HOURLY_SQL)
    assert_same_rows(jobs.stream_profile_upsert(spark, odd_dir), odd_dir, profiles.PROFILE_SNAPSHOT_WRITE_SQL)


def test_very_late_rows_and_impossible_dates_count(spark, scratch_dir):
    from adpulse.schema import AD_LOG_SCHEMA

    src, out, ckpt = (os.path.join(scratch_dir, d) for d in ("late", "late-out", "late-ckpt"))
    empty = {f.name: None for f in AD_LOG_SCHEMA.fields}
    for times in (["2026-06-07 10:00:01"] * 3, ["2026-06-01 10:00:00", "2026-02-30 10:00:00", "2026-06-07 10:59:59", ""]):
        rows = [tuple((empty | {"requestdate": t, "provincename": "p"}).values()) for t in times]
        spark.createDataFrame(rows, AD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        result = jobs.stream_hourly_region_counts(spark, "", log_path=src + "/*", output_path=out, checkpoint_location=ckpt)
    counts = {r["hour"]: r["ct"] for r in result.collect()}
    assert counts == {"2026-06-07 10:00:00": 4, "2026-06-01 10:00:00": 1, "2026-02-30 10:00:00": 1}
