"""Approximate aggregates against exact answers, and the resolved-app report."""

from __future__ import annotations

import math

from adpulse.plans import approx as jobs
from adpulse.plans import tagging
from tests.compare import assert_same_rows, duckdb_rows
from adpulse.plans.tagging_sql import PRIMARY_ID


def _exact_users(data_dir, keys):
    cols = ", ".join(keys)
    _, rows = duckdb_rows(data_dir, f"SELECT {cols}, count(DISTINCT {PRIMARY_ID}), count(*) FROM ad_log GROUP BY ALL")
    return {tuple(r[:-2]): (r[-2], r[-1]) for r in rows}


def _check_users(df, exact, keys):
    got = {tuple(r[k] for k in keys): (r["users_estimate"], r["rows"]) for r in df.collect()}
    assert set(got) == set(exact)
    for k, (est, rows) in got.items():
        want, want_rows = exact[k]
        assert rows == want_rows
        assert (est == 0) if want == 0 else abs(est - want) <= 0.05 * want


def test_distinct_users_within_bound(spark, data_dir, odd_dir):
    for d in (data_dir, odd_dir):
        _check_users(jobs.approx_distinct_users_by_app(spark, d), _exact_users(d, ["appid"]), ["appid"])
        keys = ["provincename", "cityname"]
        _check_users(jobs.approx_distinct_users_by_region(spark, d), _exact_users(d, keys), keys)


def test_quantiles_within_rank_error(spark, data_dir, odd_dir):
    for d in (data_dir, odd_dir):
        _, rows = duckdb_rows(d, "SELECT adplatformkey, list(winprice ORDER BY winprice) FROM ad_log "
                                 "WHERE winprice > 0 AND NOT isnan(winprice) GROUP BY ALL")
        exact = {r[0]: r[1] for r in rows}
        got = {r["adplatformkey"]: r for r in jobs.approx_winprice_quantiles_by_channel(spark, d).collect()}
        assert set(got) == set(exact)
        for k, vals in exact.items():
            n = len(vals)
            assert got[k]["n"] == n
            for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                target = math.ceil(q * n)
                v = got[k][col]
                ranks = [i + 1 for i, x in enumerate(vals) if x == v]
                assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_top_keywords_bounds(spark, data_dir, odd_dir):
    for d in (data_dir, odd_dir):
        exact = {r["keyword"]: r["occurrences"] for r in tagging.keyword_frequency(spark, d).collect()}
        n = sum(exact.values())
        got = {r["keyword"]: r["occurrences_estimate"] for r in jobs.approx_top_keywords(spark, d).collect()}
        assert len(got) <= 100
        assert {k for k, c in exact.items() if c > 0.01 * n} <= set(got)
        assert all(abs(c - exact[k]) <= 0.001 * n and exact[k] >= 0.005 * n for k, c in got.items())


def test_kpi_by_resolved_app_matches_sql(spark, data_dir, odd_dir):
    for d in (data_dir, odd_dir):
        assert_same_rows(tagging.kpi_by_resolved_app(spark, d), d, tagging.KPI_BY_RESOLVED_APP_SQL)
