"""Planning jobs: the fitted curve against a minimum-maximum statement, and the forecast against the day before."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.operators import planning as ops
from adpulse.plans import planning as jobs
from adpulse.sources.tables import ad_log
from tests.compare import assert_same_rows, normalized_rows


def test_win_chances_match_sql(spark, data_dir, odd_dir):
    assert assert_same_rows(jobs.win_chance_curve(spark, data_dir), data_dir, jobs.WIN_CHANCE_CURVE_SQL) > 0
    assert_same_rows(jobs.win_chance_curve(spark, odd_dir), odd_dir, jobs.WIN_CHANCE_CURVE_SQL)


def test_a_channel_over_several_ranges_has_one_curve(spark, data_dir):
    """All bids in one channel, with ranges so small that its prices lie in many tasks."""
    log = ad_log(spark, data_dir).withColumn("adplatformkey", F.lit(None).cast("string"))
    whole = normalized_rows(ops.win_chances(log))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert normalized_rows(ops.win_chances(log)) == whole
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    chances = [r[4] for r in sorted(whole, key=lambda r: r[1])]
    assert chances == sorted(chances) and len(set(chances)) > 2
    assert abs(sum(r[2] * r[4] for r in whole) - sum(r[3] for r in whole)) < 1e-4
    assert ops.win_chances(log.limit(0)).count() == 0


def test_forecast_beats_the_day_before(spark, data_dir, odd_dir):
    log = ad_log(spark, data_dir)
    rows = jobs.inventory_forecast(spark, data_dir).collect()
    assert len({(r["hour"], r["provincename"]) for r in rows}) == len(rows) and len(rows) % 24 == 0
    yesterday = {(r["hour"][11:], r["provincename"]): r["requests"] for r in ops.forecast_requests(log, jobs.FORECAST_DAY - ops.dt.timedelta(1)).collect()}
    error = sum((r["forecast"] - r["requests"]) ** 2 for r in rows)
    naive = sum((yesterday.get((r["hour"][11:], r["provincename"]), 0) - r["requests"]) ** 2 for r in rows)
    assert error < 0.7 * naive
    true = log.where(F.col("requestdate").startswith("2026-06-07 ") & (F.col("requestmode") == 1) & (F.col("processnode") >= 1)).count()
    assert 0 < sum(r["requests"] for r in rows) <= true

    earlier = ops.forecast_requests(log.where(F.col("requestdate") < "2026-06-07"), jobs.FORECAST_DAY).collect()
    forecasts = lambda found: sorted((r["hour"], r["provincename"] or "", round(r["forecast"], 9)) for r in found)
    assert forecasts(earlier) == forecasts(rows) and not any(r["requests"] for r in earlier)
    assert jobs.inventory_forecast(spark, odd_dir).count() % 24 == 0 and ops.forecast_requests(log.limit(0), jobs.FORECAST_DAY).count() == 0
