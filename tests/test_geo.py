"""Geo jobs against DuckDB statements, plus hand-worked cells and answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adpulse.functions.geo import geohash, in_box
from adpulse.operators import geo as ops
from adpulse.operators.nearest import nearest_places, place_centres
from adpulse.plans import geo as jobs
from tests.compare import assert_same_rows

CASES = [
    (jobs.filter_geo_box, jobs.FILTER_GEO_BOX_SQL),
    (jobs.distinct_coordinates, jobs.DISTINCT_COORDINATES_SQL),
    (jobs.geohash_cells, jobs.GEOHASH_CELLS_SQL),
    (jobs.lookup_business_area, jobs.LOOKUP_BUSINESS_AREA_SQL),
    (jobs.parse_geocode_responses, jobs.PARSE_GEOCODE_RESPONSES_SQL),
    (jobs.poi_fallback_areas, jobs.POI_FALLBACK_AREAS_SQL),
    (jobs.build_business_areas, jobs.BUILD_BUSINESS_AREAS_SQL),
    (jobs.build_business_area_dictionary, jobs.BUILD_BUSINESS_AREA_DICTIONARY_SQL),
    (jobs.geocode_outcome_summary, jobs.GEOCODE_OUTCOME_SUMMARY_SQL),
    (jobs.business_area_coverage, jobs.BUSINESS_AREA_COVERAGE_SQL),
    (jobs.kpi_by_business_area, jobs.KPI_BY_BUSINESS_AREA_SQL),
    (jobs.filter_located_devices, jobs.FILTER_LOCATED_DEVICES_SQL),
    (jobs.geocode_backlog, jobs.GEOCODE_BACKLOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_geo_job_matches_sql(spark, data_dir, job, sql):
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_geo_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_known_cells(spark):
    pts = [(57.64911, 10.40744, "u4pruydq"), (39.9042, 116.4074, "wx4g0bm6"),
           (3.86, 73.66, "t8smuntw"), (53.55, 135.05, "z1809hkr"), (45.0, 90.0, "y0000000")]
    df = spark.createDataFrame([(a, b, c) for a, b, c in pts], "lat double, long double, cell string")
    got = df.select("cell", geohash(F.col("lat"), F.col("long")).alias("g")).collect()
    assert all(r["cell"] == r["g"] for r in got)


def test_box_edges_and_bad_text(spark):
    rows = [("73.66", "3.86", True), ("135.05", "53.55", True), ("135.051", "40", False),
            ("n/a", "40", False), ("", "", False), (None, "40", False), ("116.40", "39.9", True),
            ("0", "0", False)]
    df = spark.createDataFrame(rows, "long string, lat string, want boolean")
    assert all(r["want"] == r["got"] for r in df.select("want", in_box(F.col("long"), F.col("lat")).alias("got")).collect())


def test_answers_hand_worked(spark):
    # Made-up geocoder answers for this test, including a deliberately cut-off body.
    bodies = [
        (200, 'renderReverse&&renderReverse({"status":0,"result":{"business":"a,b","pois":[]}})', "a;b", None),
        (200, '{"status":0,"result":{"business":"a,b"}}', "a;b", None),
        (200, '{"status":0,"result":{"business":"","pois":[{"tag":"food;cafe"},{"tag":""},'
              '{"tag":"food;cafe"},{"tag":"food;bar"}]}}', "", "food;bar;food;cafe"),
        (200, '{"status":0,"result":{"business":"","pois":[]}}', "", ""),
        (200, '{"status":302}', "", None),
        (500, "", "", None),
        (200, '{"status":0,"result":{"business":"cut', "", None),
    ]
    df = spark.createDataFrame(
        [("1", str(i), s, b) for i, (s, b, _, _) in enumerate(bodies)],
        "long string, lat string, http_status int, body string",
    ).withColumn("fetched_at", F.current_timestamp())
    parsed = {r["lat"]: r["business"] for r in ops.parse_geocode_responses(df).collect()}
    pois = {r["lat"]: r["business"] for r in ops.poi_fallback_areas(df).collect()}
    for i, (_, _, want, want_poi) in enumerate(bodies):
        assert parsed[str(i)] == want
        assert pois.get(str(i)) == want_poi


def test_merge_keeps_untouched_cells(spark):
    old = spark.createDataFrame([("a", "x"), ("b", "y")], "geohash string, business string")
    new = spark.createDataFrame([("b", "z"), ("c", "w")], "geohash string, business string")
    got = sorted(tuple(r) for r in ops.merge_business_areas(old, new).collect())
    assert got == [("a", "x"), ("b", "z"), ("c", "w")]


def test_located_devices_use_the_wide_box(spark):
    from adpulse.schema import AD_LOG_SCHEMA
    from tests.test_tagging import _log_row

    rows = [_log_row(sessionid="in", imei="a", long="135.5", lat="53.8"),
            _log_row(sessionid="noid", long="100", lat="30"),
            _log_row(sessionid="out", imei="a", long="136.1", lat="30")]
    df = spark.createDataFrame(rows, AD_LOG_SCHEMA)
    assert [r["sessionid"] for r in ops.filter_located_devices(df).collect()] == ["in"]


def test_only_valid_answers_with_text_count(spark):
    # Deliberately corrupted bodies, made up for the test.
    good = '{"status": 0, "result": {"business": %s, "pois": [{"tag": "poi"}, {"tag": 7}]}}'
    bodies = [good % '"a,b"', good % "123", good % '["a"]', (good % '"a"').replace('"', "'"), good % '"a"' + " more", good % '"a"' + "," + good % '"b"']
    rows = [(str(i), "1", 200, body, None) for i, body in enumerate(bodies)]
    answers = spark.createDataFrame(rows, "long string, lat string, http_status int, body string, fetched_at timestamp")
    found = {r["long"]: r["business"] for r in ops.parse_geocode_responses(answers).collect()}
    assert found == {"0": "a;b", "1": "", "2": "", "3": "", "4": "", "5": ""}
    assert {r["long"]: r["business"] for r in ops.poi_fallback_areas(answers).collect()} == {"1": "poi", "2": "poi"}


def test_nearest_area_equals_brute_force(spark, data_dir, odd_dir):
    assert assert_same_rows(jobs.nearest_business_area(spark, data_dir), data_dir, jobs.NEAREST_BUSINESS_AREA_SQL) > 0
    assert_same_rows(jobs.nearest_business_area(spark, odd_dir), odd_dir, jobs.NEAREST_BUSINESS_AREA_SQL)


def test_nearest_area_far_away_and_across_the_date_line(spark):
    areas = spark.createDataFrame([("xbpbpbpb", "west"), ("80000000", "east"), ("wx4g0000", "city"), ("bad", "x"), ("wx4g0001", " ")], "geohash string, business string")
    points = spark.createDataFrame([(-179.9, 0.0), (179.99, 0.0), (-60.0, -80.0), (116.4, 39.9), (116.4, 39.9)], "x_long double, x_lat double")
    centres = {r["business"]: (r["place_long"], r["place_lat"]) for r in place_centres(areas).collect()}
    assert set(centres) == {"west", "east", "city"}

    def metres(a, b):
        (x, y), (u, v) = (map(math.radians, p) for p in (a, b))
        return 2 * 6371000 * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))

    got = {(r["x_long"], r["x_lat"]): (r["business"], r["distance_m"]) for r in nearest_places(points, areas).collect()}
    assert len(got) == 4
    for point, (name, distance) in got.items():
        best = min(centres, key=lambda n: metres(point, centres[n]))
        assert (name, distance) == (best, pytest.approx(metres(point, centres[best])))
    assert nearest_places(points, areas.limit(0)).count() == 0
