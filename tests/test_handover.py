"""Jobs that use what another job stored, and the writers between them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from adpulse.operators import ml
from adpulse.plans import geo, profiles, reports, tagging
from tests.compare import assert_same_rows, normalized_rows


def test_profiles_from_the_refreshed_areas(spark, data_dir, scratch_dir):
    path = os.path.join(scratch_dir, "areas")
    result = profiles.area_refresh_user_profiles(spark, data_dir, path)
    assert assert_same_rows(result, data_dir, profiles.AREA_REFRESH_USER_PROFILES_SQL) > 0
    again = geo.build_business_area_dictionary(spark, data_dir, areas_path=path)
    assert normalized_rows(again) == normalized_rows(spark.read.parquet(path))


def test_new_area_reaches_tags(spark, data_dir, scratch_dir):
    cell = geo.geohash_cells(spark, data_dir).first()["geohash"]
    path = os.path.join(scratch_dir, "areas")
    # A made-up area name for this test.
    spark.createDataFrame([(cell, "Lantern Quay")], "geohash string, business string").write.parquet(path)
    found = geo.kpi_by_business_area(spark, data_dir, areas_path=path).select("business_area").collect()
    assert [r[0] for r in found] == ["Lantern Quay"]
    tags = tagging.tag_business_area(spark, data_dir, areas_path=path).select("tag").distinct().collect()
    assert all("Lantern Quay" in r[0] for r in tags)


def test_database_writes(spark, small_dir, monkeypatch):
    calls = []

    def record(writer, url, table, mode=None, properties=None):
        calls.append((url, table, writer._df.count(), properties))

    monkeypatch.setattr(DataFrameWriter, "jdbc", record)
    modes = []
    plain_mode = DataFrameWriter.mode
    monkeypatch.setattr(DataFrameWriter, "mode", lambda w, m: modes.append(m) or plain_mode(w, m))
    for job, table, mode in (
        (reports.region_count_report, "province_counts", "append"),
        (reports.app_kpi_report, "appname", "overwrite"),
        (reports.channel_kpi_report, "adplatformkey", "overwrite"),
    ):
        rows = job(spark, small_dir, jdbc_url="jdbc:none", jdbc_properties={"user": "u"}).count()
        assert calls[-1] == ("jdbc:none", table, rows, {"user": "u"}) and modes[-1] == mode


def test_segments_of_a_user_with_very_many_tags(spark):
    busy = spark.range(20_000).select(F.lit("busy").alias("user_id"), F.concat(F.lit("K"), "id").alias("tag"))
    others = spark.range(40).select(F.concat(F.lit("u"), "id").alias("user_id"), F.concat(F.lit("K"), F.col("id") % 4).alias("tag"))
    got = ml.audience_segments(busy.unionByName(others), k=3).collect()
    assert len(got) == 41 and len({r["user_id"] for r in got}) == 41
