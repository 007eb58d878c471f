"""Device ids, app names and tags against DuckDB statements, plus hand-worked events."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from adpulse.functions.devices import all_device_ids, has_device_id, primary_user_id
from adpulse.operators import tagging as ops
from adpulse.plans import tagging as jobs
from adpulse.schema import AD_LOG_SCHEMA
from tests.compare import assert_same_rows

CASES = [
    (jobs.primary_device_id, jobs.PRIMARY_DEVICE_ID_SQL),
    (jobs.all_device_ids, jobs.ALL_DEVICE_IDS_SQL),
    (jobs.load_app_dict, jobs.LOAD_APP_DICT_SQL),
    (jobs.resolve_app_name, jobs.RESOLVE_APP_NAME_SQL),
    (jobs.app_name_resolution_audit, jobs.APP_NAME_RESOLUTION_AUDIT_SQL),
    (jobs.tag_ad_slot_type, jobs.TAG_AD_SLOT_TYPE_SQL),
    (jobs.tag_ad_slot_name, jobs.TAG_AD_SLOT_NAME_SQL),
    (jobs.tag_app, jobs.TAG_APP_SQL),
    (jobs.tag_channel, jobs.TAG_CHANNEL_SQL),
    (jobs.tag_os, jobs.TAG_OS_SQL),
    (jobs.tag_network, jobs.TAG_NETWORK_SQL),
    (jobs.tag_carrier, jobs.TAG_CARRIER_SQL),
    (jobs.tag_keywords, jobs.TAG_KEYWORDS_SQL),
    (jobs.tag_province, jobs.TAG_PROVINCE_SQL),
    (jobs.tag_city, jobs.TAG_CITY_SQL),
    (jobs.tag_business_area, jobs.TAG_BUSINESS_AREA_SQL),
    (jobs.event_tags, jobs.EVENT_TAGS_SQL),
    (jobs.event_tags_all_ids, jobs.EVENT_TAGS_ALL_IDS_SQL),
    (jobs.daily_user_profiles, jobs.DAILY_USER_PROFILES_SQL),
    (jobs.format_profiles, jobs.FORMAT_PROFILES_SQL),
    (jobs.top_tags_per_user, jobs.TOP_TAGS_PER_USER_SQL),
    (jobs.keyword_frequency, jobs.KEYWORD_FREQUENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tagging_job_matches_sql(spark, data_dir, job, sql):
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tagging_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _log_row(**values):
    """A made-up ad-log row for tests: all ids '' unless given."""
    row = {f.name: None for f in AD_LOG_SCHEMA.fields}
    for c in ("imei", "mac", "idfa", "openudid", "androidid", "imeimd5", "macmd5", "idfamd5",
              "openudidmd5", "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1",
              "androididsha1"):
        row[c] = ""
    row.update(values)
    return Row(**row)


def test_device_id_cases(spark):
    # Made-up device ids, including whitespace-only ones.
    rows = [
        _log_row(sessionid="a", imei="1", mac="m", idfasha1="s"),
        _log_row(sessionid="b", idfamd5="x", openudidmd5="y"),
        _log_row(sessionid="c", imei=" "),
        _log_row(sessionid="d", imei="　", mac="\t"),
        _log_row(sessionid="e"),
        _log_row(sessionid="f", mac=None, openudid=None),
    ]
    df = spark.createDataFrame(rows, AD_LOG_SCHEMA)
    got = {r["sessionid"]: r for r in df.select(
        "sessionid", has_device_id().alias("has"), primary_user_id().alias("uid"), all_device_ids().alias("ids")
    ).collect()}
    assert (got["a"]["has"], got["a"]["uid"], got["a"]["ids"]) == (True, "IM1", ["IM:1", "MC:m", "IDS:s"])
    assert (got["b"]["uid"], got["b"]["ids"]) == ("MD5ODy", ["IDM:x", "ODM:y"])
    assert (got["c"]["has"], got["c"]["uid"], got["c"]["ids"]) == (True, None, [])
    assert (got["d"]["uid"], got["d"]["ids"]) == (None, [])
    assert (got["e"]["has"], got["e"]["uid"]) == (False, None)
    assert not got["f"]["has"]


def _tag_inputs(spark, stop_words, small_list=True):
    event = _log_row(
        sessionid="s1", imei="dev", adspacetype=9, adspacetypename="banner", appid="a1", appname="",
        adplatformproviderid=100001, client=2, networkmannername="Wifi", ispname="电信",
        keywords="ab|the|news|news|ninechars|🔥🔥🔥", provincename="north", cityname=" ",
        long="116.4074", lat="39.9042",
    )
    log = spark.createDataFrame([event], AD_LOG_SCHEMA)
    app_dict = spark.createDataFrame([("a1", "Reader")], "appid string, appname string")
    stop = spark.createDataFrame([(w,) for w in stop_words], "word string")
    areas = spark.createDataFrame([("wx4g0bm6", "mall;park; ")], "geohash string, business string")
    return log, app_dict, stop, areas


EXPECTED_TAGS = ["LC09", "LNbanner", "APPReader", "CN100001", "D00010002", "D00020005", "D00030003",
                 "Knews", "Knews", "K🔥🔥🔥", "ZPnorth", "mall", "park"]


def test_hand_worked_event(spark):
    log, app_dict, stop, areas = _tag_inputs(spark, ["the"])
    row = ops.event_tags(log, app_dict, stop, areas).collect()[0]
    assert row["user_id"] == "IMdev"
    assert [t["tag"] for t in row["tags"]] == EXPECTED_TAGS
    assert all(t["weight"] == 1 for t in row["tags"])
    prof = {r["tag"]: r["weight"] for r in ops.user_profiles(ops.event_tags(log, app_dict, stop, areas)).collect()}
    assert prof["Knews"] == 2 and sum(prof.values()) == len(EXPECTED_TAGS)


def test_keywords_with_a_long_stop_list_and_shuffled_joins(spark, data_dir):
    """Every event keeps its own keywords when the dictionaries are shuffled and 20,000 more stop words are listed."""
    from adpulse.sources.tables import ad_log, read_table

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log = ad_log(spark, data_dir).repartition(7)
        stop = read_table(spark, data_dir, "stopwords").select("word").union(spark.range(20_000).selectExpr("concat('stop', id)"))
        words = {r[0] for r in stop.collect()}
        events = ops.identified_events(log, "user_id")
        rows = ops.with_tags(events, None, stop, None, ["keywords"]).select("keywords", "tags").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(rows) == events.count()
    for text, tags in rows:
        assert tags == ["K" + w for w in (text or "").split("|") if 3 <= len(w) <= 8 and w not in words]


def test_stop_words_are_exact(spark):
    log, app_dict, stop, areas = _tag_inputs(spark, ["News", "news "])
    tags = [t["tag"] for t in ops.event_tags(log, app_dict, stop, areas).collect()[0]["tags"]]
    assert tags.count("Knews") == 2 and "Kthe" in tags


def test_profiles_do_not_depend_on_partitioning(spark, data_dir):
    a = jobs.daily_user_profiles(spark, data_dir)
    b = a.repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dictionaries_from_text_files(spark, scratch_dir):
    import os

    from adpulse.sources.dictionaries import read_app_dict_text, read_stopwords_text

    # Made-up dictionary files: a header, a short line, a blank line and a re-listed app id.
    folder = os.path.join(scratch_dir, "apps")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.tsv"), "w", encoding="utf-8") as fh:
        fh.write("id\tappname\tcat\tver\tappid\turl\n")
        fh.write("1\tFirst\tx\t1\tcom.a\tu\n")
        fh.write("2\tshort\n\n")
        fh.write("3\t\tx\t1\tcom.b\tu\n")
        fh.write("4\tSecond \tx\t1\tcom.a\tu\textra\n")
    got = {r["appid"]: r["appname"] for r in read_app_dict_text(spark, folder).collect()}
    assert got == {"appid": "appname", "com.a": "Second ", "com.b": ""}
    words = os.path.join(scratch_dir, "stop.txt")
    with open(words, "w", encoding="utf-8") as fh:
        fh.write("the\nThe\nthe\nthe \n\n")
    assert sorted(r["word"] for r in read_stopwords_text(spark, words).collect()) == ["", "The", "the", "the "]


def test_profile_text_lines_are_written(spark, small_dir, scratch_dir):
    import os

    out = os.path.join(scratch_dir, "profiles")
    profiles = jobs.daily_user_profiles(spark, small_dir, output_path=out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert len(lines) == profiles.select("user_id").distinct().count()
    user, *pairs = lines[0].split(",")
    got = {r["tag"]: r["weight"] for r in profiles.where(profiles.user_id == user).collect()}
    assert len(got) <= len(pairs) and all(p.rsplit(":", 1)[0] in got or ":" in p for p in pairs)
