"""Device-id, app-name and tagging jobs, and the daily user profiles.

The side dictionaries are read from the folder's ``app_dict_lines`` and
``stopwords`` tables (their text-file forms can be read with
``sources.dictionaries.read_app_dict_text`` / ``read_stopwords_text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.devices import all_device_ids as all_ids_expr
from adpulse.functions.devices import primary_user_id
from adpulse.operators import tagging as ops
from adpulse.plans import tagging_sql as sql
from adpulse.session import output_or_scratch, stored
from adpulse.sinks import files
from adpulse.sources.dictionaries import (
    app_dict_from_lines,
    read_app_dict_text,
    read_stopwords_text,
    stopwords_from_table,
)
from adpulse.sources.tables import ad_log, business_areas, read_table

PRIMARY_DEVICE_ID_SQL = sql.PRIMARY_DEVICE_ID_SQL
ALL_DEVICE_IDS_SQL = sql.ALL_DEVICE_IDS_SQL
LOAD_APP_DICT_SQL = sql.LOAD_APP_DICT_SQL
RESOLVE_APP_NAME_SQL = sql.RESOLVE_APP_NAME_SQL
APP_NAME_RESOLUTION_AUDIT_SQL = sql.APP_NAME_RESOLUTION_AUDIT_SQL
EVENT_TAGS_SQL = sql.EVENT_TAGS_SQL
EVENT_TAGS_ALL_IDS_SQL = sql.EVENT_TAGS_ALL_IDS_SQL
DAILY_USER_PROFILES_SQL = sql.DAILY_USER_PROFILES_SQL
FORMAT_PROFILES_SQL = sql.FORMAT_PROFILES_SQL
TOP_TAGS_PER_USER_SQL = sql.TOP_TAGS_PER_USER_SQL
KEYWORD_FREQUENCY_SQL = sql.KEYWORD_FREQUENCY_SQL
KPI_BY_RESOLVED_APP_SQL = sql.KPI_BY_RESOLVED_APP_SQL
TAG_AD_SLOT_TYPE_SQL = sql.family_tag_sql("slot_type")
TAG_AD_SLOT_NAME_SQL = sql.family_tag_sql("slot_name")
TAG_APP_SQL = sql.family_tag_sql("app")
TAG_CHANNEL_SQL = sql.family_tag_sql("channel")
TAG_OS_SQL = sql.family_tag_sql("os")
TAG_NETWORK_SQL = sql.family_tag_sql("network")
TAG_CARRIER_SQL = sql.family_tag_sql("carrier")
TAG_KEYWORDS_SQL = sql.family_tag_sql("keywords")
TAG_PROVINCE_SQL = sql.family_tag_sql("province")
TAG_CITY_SQL = sql.family_tag_sql("city")
TAG_BUSINESS_AREA_SQL = sql.family_tag_sql("business")


def app_dict(spark: SparkSession, data_dir: str, text_path: str | None = None) -> DataFrame:
    if text_path:
        return read_app_dict_text(spark, text_path)
    return app_dict_from_lines(read_table(spark, data_dir, "app_dict_lines"))


def stopwords(spark: SparkSession, data_dir: str, text_path: str | None = None) -> DataFrame:
    if text_path:
        return read_stopwords_text(spark, text_path)
    return stopwords_from_table(read_table(spark, data_dir, "stopwords"))


def load_app_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One app name per app id, the last listing winning."""
    return app_dict(spark, data_dir)


def primary_device_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ad event's primary user id (prefix + first non-blank id by priority)."""
    return ad_log(spark, data_dir).select("sessionid", primary_user_id().alias("user_id"))


def all_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ad event's list of prefixed non-blank device ids."""
    return ad_log(spark, data_dir).select("sessionid", all_ids_expr().alias("ids"))


def resolve_app_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ad event's app name: own, else the dictionary's, else its app id."""
    resolved = ops.resolve_app_names(ad_log(spark, data_dir).select("sessionid", "appid", "appname"),
                                     app_dict(spark, data_dir))
    return resolved.select("sessionid", "appid", "app_name")


def app_name_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How app names were resolved across all events."""
    return ops.app_name_resolution_audit(ad_log(spark, data_dir), app_dict(spark, data_dir))


def _family_job(name: str, family: str, doc: str):
    def job(spark: SparkSession, data_dir: str, areas_path: str | None = None) -> DataFrame:
        return ops.family_tag_rows(
            ad_log(spark, data_dir),
            family,
            app_dict=app_dict(spark, data_dir) if family == "app" else None,
            stopwords=stopwords(spark, data_dir) if family == "keywords" else None,
            areas=business_areas(spark, data_dir, areas_path) if family == "business" else None,
        )

    job.__doc__ = doc
    job.__name__ = job.__qualname__ = name
    return job


tag_ad_slot_type = _family_job("tag_ad_slot_type", "slot_type", "(user_id, tag) for each event's ad slot type.")
tag_ad_slot_name = _family_job("tag_ad_slot_name", "slot_name", "(user_id, tag) for each event's ad slot name.")
tag_app = _family_job("tag_app", "app", "(user_id, tag) for each event's resolved app name.")
tag_channel = _family_job("tag_channel", "channel", "(user_id, tag) for each event's platform provider id.")
tag_os = _family_job("tag_os", "os", "(user_id, tag) for each event's operating-system code.")
tag_network = _family_job("tag_network", "network", "(user_id, tag) for each event's network type.")
tag_carrier = _family_job("tag_carrier", "carrier", "(user_id, tag) for each event's carrier.")
tag_keywords = _family_job("tag_keywords", "keywords", "(user_id, tag) for each usable keyword of an event.")
tag_province = _family_job("tag_province", "province", "(user_id, tag) for each event's province, when present.")
tag_city = _family_job("tag_city", "city", "(user_id, tag) for each event's city, when present.")
tag_business_area = _family_job("tag_business_area", "business", "(user_id, tag) for each area name of an event's cell.")


def event_tags(spark: SparkSession, data_dir: str, areas_path: str | None = None) -> DataFrame:
    """All tags of each identified event, keyed by its primary id."""
    return ops.event_tags(
        ad_log(spark, data_dir), app_dict(spark, data_dir), stopwords(spark, data_dir),
        business_areas(spark, data_dir, areas_path),
    )


def event_tags_all_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags of each event with ids (no business areas), keyed by all its ids."""
    return ops.event_tags_all_ids(ad_log(spark, data_dir), app_dict(spark, data_dir), stopwords(spark, data_dir))


def user_profiles_of(
    spark: SparkSession,
    data_dir: str,
    app_dict_path: str | None = None,
    stopwords_path: str | None = None,
    areas_path: str | None = None,
) -> DataFrame:
    """Tag weights summed per (user_id, tag) over all identified events (no output written)."""
    tagged = ops.event_tags(
        ad_log(spark, data_dir), app_dict(spark, data_dir, app_dict_path),
        stopwords(spark, data_dir, stopwords_path), business_areas(spark, data_dir, areas_path),
    )
    return ops.user_profiles(tagged)


def daily_user_profiles(
    spark: SparkSession,
    data_dir: str,
    app_dict_path: str | None = None,
    stopwords_path: str | None = None,
    areas_path: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Tag weights summed per (user_id, tag) over all identified events.

    With ``app_dict_path`` / ``stopwords_path`` the dictionaries are read from
    their text files, and with ``areas_path`` the area dictionary from where a
    build wrote it. The weights are stored once; one text line per user (see ``format_profiles``) is
    written to ``output_path`` (default: a new folder under the checkpoint
    root).
    """
    profiles = stored(user_profiles_of(spark, data_dir, app_dict_path, stopwords_path, areas_path), "profiles")
    files.write_text(ops.format_profiles(profiles), output_or_scratch(spark, output_path, "profile_text"))
    return profiles


def format_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text line per user: user_id then tag:weight pairs sorted by tag."""
    return ops.format_profiles(user_profiles_of(spark, data_dir))


def top_tags_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's five heaviest tags."""
    return ops.top_tags(user_profiles_of(spark, data_dir), 5)


def kpi_by_resolved_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel and spend metrics per resolved app name (own, dictionary or app id)."""
    from adpulse.operators.reports import METRIC_INPUTS, kpi_report

    log = ad_log(spark, data_dir).select("appid", "appname", *METRIC_INPUTS)
    return kpi_report(ops.resolve_app_names(log, app_dict(spark, data_dir)), ["app_name"])


def keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and rows per usable keyword across the whole log."""
    return ops.keyword_frequency(ad_log(spark, data_dir), stopwords(spark, data_dir))


