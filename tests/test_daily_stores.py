"""Jobs that carry a store from run to run: device components, reach summaries, and repeated deliveries."""

from __future__ import annotations

import os

import pytest
from adpulse.operators.reach import reach_overlap
from adpulse.plans import approx, graph
from adpulse.plans.tagging_sql import ALL_IDS, PRIMARY_ID
from tests.compare import duckdb_rows

DAY = "CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN substr(requestdate, 1, 10) END"


def plain_merges(data_dir: str) -> tuple[set, dict]:
    """Relabelled components by day, and the last labels, from a plain union of sets."""
    _, rows = duckdb_rows(data_dir, f"SELECT DISTINCT {DAY} AS day, {ALL_IDS} AS ids FROM ad_log ORDER BY day NULLS FIRST")
    labels, merges = {}, set()
    for day in sorted({r[0] for r in rows}, key=lambda d: d or ""):
        before = dict(labels)
        for ids in (r[1] for r in rows if r[0] == day):
            old = {labels.setdefault(i, i) for i in ids}
            if len(old) > 1:
                labels = {k: min(old) if v in old else v for k, v in labels.items()}
        moved = {(before[i], labels[i]) for i in before if before[i] != labels[i]}
        merges |= {(day, old, new, sum(v == old for v in before.values())) for old, new in moved}
    return merges, labels


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_daily_merges_equal_a_plain_union(spark, folder, request, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    merges, labels = plain_merges(data_dir)
    got = graph.identity_daily_merges(spark, data_dir, scratch_dir).collect()
    assert len(got) == len(merges) and {tuple(r) for r in got} == merges and merges
    last = max(f for f in os.listdir(scratch_dir) if f != "until=unknown")
    stored = {r["id"]: r["component"] for r in spark.read.parquet(f"{scratch_dir}/{last}").collect()}
    assert stored == labels == {r["id"]: r["component"] for r in graph.identity_components(spark, data_dir).collect()}


def test_period_reach_is_within_its_error(spark, data_dir, scratch_dir):
    path = f"{scratch_dir}/summaries"
    jobs = {(("2026-06-01", "2026-06-03"), ("2026-06-04", "2026-06-07")): approx.period_reach_overlap(spark, data_dir, summaries_path=path)}
    other = ("2026-06-02", "2026-06-05"), ("2026-06-05", "2026-06-06")
    jobs[other] = reach_overlap(spark.read.parquet(path), *other)
    dims = {"region": ("provincename", "cityname"), "carrier": ("ispname", "NULL"), "network": ("networkmannername", "NULL"), "device_type": ("devicetype", "NULL"), "os": ("client", "NULL"), "app": ("appname", "NULL"), "channel": ("adplatformkey", "NULL")}
    users = " UNION ALL ".join(f"SELECT '{d}' AS d, CAST({a} AS VARCHAR) AS a, CAST({b} AS VARCHAR) AS b, {DAY} AS day, {PRIMARY_ID} AS u FROM ad_log" for d, (a, b) in dims.items())
    for (first, second), job in jobs.items():
        inside = lambda p: f"coalesce(bool_or(day BETWEEN '{p[0]}' AND '{p[1]}'), false)"
        _, rows = duckdb_rows(data_dir, f"""
            SELECT d, a, b, count(*) FILTER (WHERE x), count(*) FILTER (WHERE y), count(*) FILTER (WHERE x AND y)
            FROM (SELECT d, a, b, u, {inside(first)} AS x, {inside(second)} AS y FROM ({users}) WHERE u IS NOT NULL GROUP BY ALL)
            WHERE x OR y GROUP BY ALL""")
        exact = {r[:3]: r[3:] for r in rows}
        got = {tuple(r[:3]): tuple(r[3:]) for r in job.collect()}
        assert got.keys() == exact.keys()
        for key, (x, y, both) in exact.items():
            assert got[key][0] == pytest.approx(x, rel=0.05) and got[key][1] == pytest.approx(y, rel=0.05)
            assert abs(got[key][2] - both) <= 0.05 * (x + y - both)
