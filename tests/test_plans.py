"""Physical-plan properties: single scans, pruned columns, no Python evaluation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from adpulse.functions.geo import GEOHASH_ALPHABET, geohash
from adpulse.operators import tagging as tagging_ops
from adpulse.plans import audience, geo, graph, ml, profiles, reports, tagging
from adpulse.streaming import jobs as streaming


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _plans_with_stored(monkeypatch, job) -> str:
    """The plan of ``job``'s result after those of the events that it stores."""
    plans = []
    store = tagging_ops.stored
    with monkeypatch.context() as patch:
        patch.setattr(tagging_ops, "stored", lambda df, label: (plans.append(_plan(df)), store(df, label))[1])
        plans.append(_plan(job()))
    return "\n".join(plans)


def test_profiles_are_computed_once_without_python(spark, data_dir, monkeypatch):
    written = []
    monkeypatch.setattr(tagging.files, "write_text", lambda df, path: written.append(_plan(df)))
    result = _plan(tagging.daily_user_profiles(spark, data_dir))
    assert "ad_log.parquet" not in result and "ad_log.parquet" not in written[0]
    plan = _plans_with_stored(monkeypatch, lambda: tagging.user_profiles_of(spark, data_dir))
    assert plan.count("ad_log.parquet") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "title" not in plan and "bidprice" not in plan


def test_reports_scan_only_needed_columns(spark, data_dir):
    for df in (reports.kpi_all_dimensions(spark, data_dir), geo.kpi_by_business_area(spark, data_dir)):
        plan = _plan(df)
        assert plan.count("ad_log.parquet") == 1
        assert "keywords" not in plan and "imei" not in plan and "EvalPython" not in plan


def _bisect_geohash(lat: float, lon: float, length: int = 8) -> str:
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < length:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bits.append(1 if lon >= mid else 0)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        even = not even
        if len(bits) == 5:
            out.append(GEOHASH_ALPHABET[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_geohash_matches_bisection(spark):
    rnd = random.Random(11)
    pts = [(round(rnd.uniform(3.86, 53.55), rnd.choice([4, 5, 6])), round(rnd.uniform(73.66, 135.05), rnd.choice([4, 5, 6])))
           for _ in range(3000)]
    # Points on cell borders: multiples of the finest cell sizes.
    pts += [(k * 180 / 2**20 - 90, j * 360 / 2**20 - 180) for k, j in ((524288 + 123456, 786432), (700000, 900000))]
    df = spark.createDataFrame(pts, "lat double, long double")
    got = df.select("lat", "long", geohash(F.col("lat"), F.col("long")).alias("g")).collect()
    assert all(r["g"] == _bisect_geohash(r["lat"], r["long"]) for r in got)


def test_large_input_settings_scale_with_input():
    from adpulse.session import large_input_settings

    small = large_input_settings(1 << 30, 8)
    big = large_input_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == (5 << 40) // (128 << 20)
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 1 << 30
    exact = large_input_settings(100 << 40, 100, shuffled_bytes=1 << 40)
    assert int(exact["spark.sql.shuffle.partitions"]) == 8192
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_tagging_reads_the_log_once(spark, small_dir, monkeypatch):
    for job in (tagging.event_tags, tagging.event_tags_all_ids):
        plan = _plans_with_stored(monkeypatch, lambda: job(spark, small_dir))
        assert plan.count("ad_log.parquet") == 1 and "title" not in plan


@pytest.mark.parametrize("job", [
    audience.lookalike_audience,
    tagging.event_tags,
    graph.merged_identity_profiles,
    graph.identity_component_profiles_latest,
    tagging.event_tags_all_ids,
    profiles.profile_snapshot_write,
    streaming.stream_profile_upsert,
    tagging.daily_user_profiles,
    profiles.profile_daily_delta,
    ml.audience_segments,
    tagging.format_profiles,
    tagging.top_tags_per_user,
    profiles.area_refresh_user_profiles,
], ids=lambda job: job.__name__)
def test_stop_words_need_no_copy_of_the_events(spark, small_dir, monkeypatch, job):
    """Tags come straight from the log: no event is stored, and none joined on its keywords."""
    monkeypatch.setattr(tagging_ops, "stored", lambda df, label: pytest.fail(f"{label} stored"))
    plans, with_tags = [], tagging_ops.with_tags
    monkeypatch.setattr(tagging_ops, "with_tags", lambda *args: (df := with_tags(*args), plans.append(_plan(df)))[0])
    job(spark, small_dir)
    assert plans and all("Generate" not in plan for plan in plans)


@pytest.mark.parametrize("job", [graph.merged_identity_profiles, graph.identity_component_profiles_latest], ids=lambda job: job.__name__)
def test_merged_profiles_move_each_event_before_it_is_tagged(spark, small_dir, monkeypatch, job):
    """Components are joined to the events, not to their many tags, and id lists move with neither."""
    plans, merge = [], graph.identity.merged_profiles
    monkeypatch.setattr(graph.identity, "merged_profiles", lambda *args: (df := merge(*args), plans.append(_plan(df)))[0])
    job(spark, small_dir)
    joined_later = plans[0].split("Generate")[0]
    assert "Join" not in joined_later and "Join" in plans[0]
