"""Metric reports against DuckDB statements of the same definitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from adpulse.operators import reports as ops
from adpulse.plans import reports as jobs
from tests.compare import assert_same_rows

CASES = [
    (jobs.region_count_report, jobs.REGION_COUNTS_SQL),
    (jobs.app_kpi_report, jobs.KPI_BY_APP_SQL),
    (jobs.channel_kpi_report, jobs.KPI_BY_CHANNEL_SQL),
    (jobs.kpi_by_region, jobs.KPI_BY_REGION_SQL),
    (jobs.kpi_by_carrier, jobs.KPI_BY_CARRIER_SQL),
    (jobs.kpi_by_network, jobs.KPI_BY_NETWORK_SQL),
    (jobs.kpi_by_device_type, jobs.KPI_BY_DEVICE_TYPE_SQL),
    (jobs.kpi_by_os, jobs.KPI_BY_OS_SQL),
    (jobs.kpi_all_dimensions, jobs.KPI_ALL_DIMENSIONS_SQL),
    (jobs.kpi_by_region_day, jobs.KPI_BY_REGION_DAY_SQL),
    (jobs.kpi_by_hour, jobs.KPI_BY_HOUR_SQL),
    (jobs.kpi_by_app_day, jobs.KPI_BY_APP_DAY_SQL),
    (jobs.top_apps_by_spend_per_province, jobs.TOP_APPS_BY_SPEND_PER_PROVINCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, job, sql):
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_report_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _event(key, rm, pn, eff, bill, bid, win, order, winprice, pay):
    return Row(k=key, requestmode=rm, processnode=pn, iseffective=eff, isbilling=bill,
               isbid=bid, iswin=win, adorderid=order, winprice=winprice, adpayment=pay)


def test_hand_worked_metrics(spark):
    rows = [
        _event("a", 1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
        _event("a", 1, 3, 1, 1, 1, 1, 7, 2000.0, 3000.0),
        _event("a", 1, 2, 1, 1, 1, 0, 7, 500.0, 1000.0),
        _event("a", 1, 3, 1, 1, 1, 1, 0, 1000.0, 1000.0),
        _event("a", 2, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
        _event("a", 2, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
        _event("a", 3, 0, 1, 0, 0, 0, 0, None, 0.0),
        _event("b", 3, 0, 1, 1, 0, 1, 7, 900.0, 900.0),
    ]
    out = {r["k"]: r for r in ops.kpi_report(spark.createDataFrame(rows), ["k"]).collect()}
    assert tuple(out["a"])[1:] == (4, 3, 2, 3, 1, 2, 1, 3.5, 5.0, 33.33, 50.0)
    assert tuple(out["b"])[1:] == (0, 0, 0, 0, 1, 0, 1, 0.0, 0.0, None, None)


def test_all_dimensions_totals_agree(spark, data_dir):
    df = jobs.kpi_all_dimensions(spark, data_dir)
    totals = df.groupBy("dimension").sum("origin_count", "bid_count", "click_count").collect()
    assert len(totals) == 7
    assert len({tuple(r)[1:] for r in totals}) == 1


def test_report_scan_is_pruned(spark, data_dir):
    plan = jobs.kpi_by_carrier(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "keywords" not in plan and "imei" not in plan


def test_sql_over_log_matches_dataframe(spark, data_dir):
    from adpulse.sources.tables import ad_log

    log = ad_log(spark, data_dir)
    via_sql = ops.sql_over_log(log, "SELECT provincename, cityname, count(*) AS ct FROM ad_log GROUP BY 1, 2")
    assert via_sql.exceptAll(ops.region_counts(log)).count() == 0


def test_event_time_must_be_exact(spark):
    from pyspark.sql import functions as F

    from adpulse.functions.text import day_of, hour_of

    rows = [("2026-06-01 07:59:59",), ("2026-06-01 07:59:59\n",), ("2026/06/01 07:59:59",), ("",), (None,),
            ("2026-06-01 7:59:59",)]
    got = spark.createDataFrame(rows, "t string").select(
        day_of(F.col("t")).alias("d"), hour_of(F.col("t")).alias("h")).collect()
    assert [tuple(r) for r in got] == [("2026-06-01", "2026-06-01 07:00:00")] + [(None, None)] * 5
