"""Audience jobs against DuckDB statements, and made-up users with very many apps or scaled weights."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from adpulse.operators import audience as ops
from adpulse.plans import audience as jobs
from tests.compare import assert_same_rows, normalized_rows
from tests.test_clicks import made_up_log

CASES = [
    (jobs.app_affinity, jobs.APP_AFFINITY_SQL),
    (jobs.lookalike_audience, jobs.LOOKALIKE_AUDIENCE_SQL),
    (jobs.advertiser_reach_frequency, jobs.ADVERTISER_REACH_FREQUENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audience_job_matches_sql(spark, data_dir, odd_dir, job, sql):
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_affinity_with_users_of_every_app(spark, monkeypatch):
    """Seven placeholder users have every app: four are read from bits, three are split over tasks."""
    monkeypatch.setattr(ops, "LEFT_APPS", 8)
    rng = random.Random(6)
    apps = [f"app{i}" for i in range(40)]
    used = {f"all{i}": set(apps) for i in range(7)} | {f"u{i}": set(rng.sample(apps, rng.randint(1, 6))) for i in range(200)} | {"none": {""}}
    log = made_up_log(spark, [(user, 1, 1, "", "s") for user in used]).drop("appid")
    log = log.join(spark.createDataFrame([(u, a) for u, x in used.items() for a in x] * 2, "imei string, appid string"), "imei")
    for least in (5, 12):
        both = Counter(pair for x in used.values() for pair in combinations(sorted(x), 2))
        users = Counter(a for x in used.values() for a in x)
        expected = {(a, b): (users[a], users[b], n, pytest.approx(n * len(used) / users[a] / users[b])) for (a, b), n in both.items() if n >= least}
        got = {(r[0], r[1]): tuple(r[2:]) for r in ops.app_affinity(log, least).collect()}
        assert got == expected and got


def test_scaled_weights_change_no_score(spark):
    rows = [("a", "x", 2), ("a", "y", 1), ("b", "x", 1), ("c", "y", 3), ("c", "z", 4), ("d", "z", 1)]
    profiles = spark.createDataFrame(rows, "user_id string, tag string, weight long")
    seeds = spark.createDataFrame([("a",), ("a",), (None,), ("no profile",)], "user_id string")
    scaled = profiles.withColumn("weight", F.when(F.col("user_id") == "c", F.col("weight") * 1000).otherwise(F.col("weight")))
    expected = [("b", pytest.approx(2 / 5**0.5)), ("c", pytest.approx(3 / 5 / 5**0.5)), ("d", 0.0)]
    assert normalized_rows(ops.lookalikes(profiles, seeds)) == expected == normalized_rows(ops.lookalikes(scaled, seeds))
    assert {r["score"] for r in ops.lookalikes(profiles, seeds.limit(0)).collect()} == {None}


def test_linked_ids_are_one_person(spark):
    """Two ids seen together in any event are one person, also where an impression shows only one of them."""
    log = made_up_log(spark, [("a", 1, 2, "", "1"), ("b", 1, 2, "", "2"), ("b", 1, 2, "", "3"), ("c", 1, 2, "", "4"), ("", 1, 2, "", "5"), ("", 2, 2, "", "6")])
    people = spark.createDataFrame([("IM:a", "IM:a"), ("IM:b", "IM:a"), ("IM:c", "IM:c")], "id string, component string")
    assert sorted(tuple(r) for r in ops.reach_and_frequency(log, people).collect()) == [(1, 5, 1, 2, 2.0, 3), (2, 1, 1, 0, None, 0)]
