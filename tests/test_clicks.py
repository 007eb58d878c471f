"""Click jobs against DuckDB statements, and hand-worked times at the borders of days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.functions.text import datetime_text, second_of
from adpulse.operators import clicks as ops
from adpulse.plans import clicks as jobs
from adpulse.schema import AD_LOG_SCHEMA
from tests.compare import assert_same_rows

CASES = [
    (jobs.click_attribution, jobs.CLICK_ATTRIBUTION_SQL),
    (jobs.click_burst_audit, jobs.CLICK_BURST_AUDIT_SQL),
    (jobs.click_chance_by_exposure, jobs.CLICK_CHANCE_BY_EXPOSURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_click_job_matches_sql(spark, data_dir, odd_dir, job, sql):
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_seconds_of_real_times_only(spark):
    good = ["1970-01-01 00:00:00", "2026-06-01 23:59:59", "2024-02-29 12:30:05", "1969-12-31 23:59:58"]
    bad = ["2026-02-29 00:00:00", "2026-06-01 24:00:00", "2026-06-01 10:60:00", "2026-06-01 10:00:60", "2026/06/01 10:00:00", "", None, "2026-06-01 10:00:00\n"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", second_of(F.col("t")).alias("s"))
    got = rows.select("t", "s", datetime_text(F.col("s")).alias("back")).collect()
    assert [r["back"] for r in got] == good + [None] * len(bad)
    assert [r["s"] for r in got[:4]] == [0, 1780358399, 1709209805, -2]


def made_up_log(spark, events):
    """Made-up log rows from (user, advertiser, mode, time, session)."""
    filled = {"iseffective": 1, "mac": "", "idfa": ""}
    names = [f.name for f in AD_LOG_SCHEMA.fields]
    rows = []
    for user, advertiser, mode, time, session in events:
        row = filled | {"imei": user, "advertisersid": advertiser, "requestmode": mode, "requestdate": time, "sessionid": session}
        rows.append(tuple(row.get(n) for n in names))
    return spark.createDataFrame(rows, AD_LOG_SCHEMA)


def test_attribution_across_midnight(spark):
    log = made_up_log(spark, [
        ("u", 1, 2, "2026-06-01 10:00:00", "old"), ("u", 1, 2, "2026-06-01 23:00:00", "a"), ("u", 1, 2, "2026-06-01 23:00:00", "b"),
        ("u", 2, 2, "2026-06-01 23:30:00", "other"), ("u", 1, 3, "2026-06-02 23:00:00", "c1"), ("u", 1, 3, "2026-06-02 23:00:01", "c2"),
        ("u", 1, 3, "2026-06-01 10:00:00", "c3"), ("u", 1, 3, "2026-06-01 09:59:59", "c4"), (None, 1, 3, "2026-06-01 23:10:00", "c5"), ("u", 1, 3, "", "c6"),
    ])
    got = {r["sessionid"]: (r["user_id"], r["impression_sessionid"], r["lag_seconds"]) for r in ops.attribute_clicks(log).collect()}
    assert got == {"c1": ("IMu", "b", 86400), "c2": ("IMu", None, None), "c3": ("IMu", "old", 0), "c4": ("IMu", None, None), "c5": (None, None, None), "c6": ("IMu", None, None)}


def test_burst_across_midnight_of_a_very_busy_user(spark):
    at = lambda second: f"2026-06-0{1 + second // 86400} {second % 86400 // 3600:02}:{second % 3600 // 60:02}:{second % 60:02}"
    busy = [("0", 1, 3, at(86400 - 1800 + i * 6), f"s{i}") for i in range(700)]
    log = made_up_log(spark, [*busy, busy[0], ("v", 1, 3, "no time", "x"), ("v", 1, 2, at(5), "y")])
    got = {r["user_id"]: tuple(r[1:]) for r in ops.click_bursts(log).collect()}
    assert got == {"IM0": (700, 601, "2026-06-01 23:30:00"), "IMv": (1, 0, None)}
