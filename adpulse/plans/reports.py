"""Report jobs: regional counts and the funnel/spend metric reports.

Each job reads the ad log from a data folder, builds the report lazily and
returns it. Jobs that publish their report take the output locations as
keyword arguments and store the (small) report once before writing it to
several sinks, so the log is scanned once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import reports as ops
from adpulse.plans.kpi_sql import kpi_sql
from adpulse.sinks import files, jdbc
from adpulse.session import output_or_scratch, stored
from adpulse.sources.tables import ad_log

REGION_COUNTS_SQL = (
    "SELECT provincename, cityname, count(*) AS ct FROM ad_log GROUP BY provincename, cityname"
)
KPI_BY_REGION_SQL = kpi_sql("provincename, cityname", "provincename, cityname")
KPI_BY_CARRIER_SQL = kpi_sql("ispname", "ispname")
KPI_BY_NETWORK_SQL = kpi_sql("networkmannername", "networkmannername")
KPI_BY_DEVICE_TYPE_SQL = kpi_sql("devicetype", "devicetype")
KPI_BY_OS_SQL = kpi_sql("client", "client")
KPI_BY_APP_SQL = kpi_sql("appname", "appname")
KPI_BY_CHANNEL_SQL = kpi_sql("adplatformkey", "adplatformkey")

_EXACT_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
KPI_BY_REGION_DAY_SQL = kpi_sql(
    f"CASE WHEN regexp_matches(requestdate, {_EXACT_TS}) THEN substr(requestdate, 1, 10) END AS day, provincename",
    "day, provincename",
)
KPI_BY_APP_DAY_SQL = kpi_sql(
    f"CASE WHEN regexp_matches(requestdate, {_EXACT_TS}) THEN substr(requestdate, 1, 10) END AS day, appname",
    "day, appname",
)
KPI_BY_HOUR_SQL = kpi_sql(
    f"CASE WHEN regexp_matches(requestdate, {_EXACT_TS}) THEN substr(requestdate, 1, 13) || ':00:00' END AS hour",
    "hour",
)
KPI_ALL_DIMENSIONS_SQL = " UNION ALL ".join(
    kpi_sql(f"'{name}' AS dimension, CAST({k1} AS VARCHAR) AS key1, {k2} AS key2",
            "dimension, key1, key2")
    for name, k1, k2 in [
        ("region", "provincename", "cityname"),
        ("carrier", "ispname", "CAST(NULL AS VARCHAR)"),
        ("network", "networkmannername", "CAST(NULL AS VARCHAR)"),
        ("device_type", "devicetype", "CAST(NULL AS VARCHAR)"),
        ("os", "client", "CAST(NULL AS VARCHAR)"),
        ("app", "appname", "CAST(NULL AS VARCHAR)"),
        ("channel", "adplatformkey", "CAST(NULL AS VARCHAR)"),
    ]
)
TOP_APPS_BY_SPEND_PER_PROVINCE_SQL = """
SELECT provincename, CAST(rank AS INTEGER) AS rank, appid, consume_count FROM (
  SELECT provincename, appid, consume_count,
         row_number() OVER (PARTITION BY provincename
                            ORDER BY consume_count DESC, appid ASC NULLS LAST) AS rank
  FROM (SELECT provincename, appid,
               CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1
                        THEN coalesce(adpayment, 0) ELSE 0 END) / 1000 AS DOUBLE) AS consume_count
        FROM ad_log GROUP BY provincename, appid) s) r
WHERE rank <= 10
"""


def _publish_once(report: DataFrame, sinks: list) -> DataFrame:
    """Run every sink over one stored copy of ``report``, then return that copy."""
    if not sinks:
        return report
    report = stored(report, "report")
    for sink in sinks:
        sink(report)
    return report


def region_count_report(
    spark: SparkSession,
    data_dir: str,
    json_dir: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """Event counts per (province, city), published as JSON lines to ``json_dir``
    (default: a new folder under the checkpoint root) and, with ``jdbc_url``,
    appended to the database table ``province_counts`` (a rerun appends again)."""
    report = ops.region_counts(ad_log(spark, data_dir))
    json_path = output_or_scratch(spark, json_dir, "region_counts_json")
    sinks = [lambda df: files.write_json_lines(df, json_path)]
    if jdbc_url:
        sinks.append(lambda df: jdbc.append_table(df, jdbc_url, "province_counts", jdbc_properties))
    return _publish_once(report, sinks)


def _kpi_job(name: str, keys: list[str], table_name: str, doc: str):
    def job(
        spark: SparkSession,
        data_dir: str,
        jdbc_url: str | None = None,
        jdbc_properties: dict | None = None,
    ) -> DataFrame:
        report = ops.kpi_report(ad_log(spark, data_dir), keys)
        sinks = []
        if jdbc_url:
            sinks.append(lambda df: jdbc.replace_table(df, jdbc_url, table_name, jdbc_properties))
        return _publish_once(report, sinks)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = f"{doc} With ``jdbc_url`` the report replaces database table ``{table_name}``."
    return job


app_kpi_report = _kpi_job("app_kpi_report", ["appname"], "appname", "Metrics per raw app name.")
channel_kpi_report = _kpi_job("channel_kpi_report", ["adplatformkey"], "adplatformkey", "Metrics per channel key.")
kpi_by_region = _kpi_job("kpi_by_region", ["provincename", "cityname"], "area_dis", "Metrics per (province, city).")
kpi_by_carrier = _kpi_job("kpi_by_carrier", ["ispname"], "operation", "Metrics per carrier name.")
kpi_by_network = _kpi_job("kpi_by_network", ["networkmannername"], "network_name", "Metrics per network type name.")
kpi_by_device_type = _kpi_job("kpi_by_device_type", ["devicetype"], "device_type", "Metrics per device type code.")
kpi_by_os = _kpi_job("kpi_by_os", ["client"], "client_type", "Metrics per operating-system code.")


def kpi_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven metric reports in one long table (one scan, one shuffle)."""
    return ops.kpi_all_dimensions(ad_log(spark, data_dir))


def kpi_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics per province from the event-time text."""
    return ops.kpi_by_region_day(ad_log(spark, data_dir))


def kpi_by_app_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics per raw app name, for app-level pacing."""
    return ops.kpi_by_app_day(ad_log(spark, data_dir))


def kpi_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics over the whole log."""
    return ops.kpi_by_hour(ad_log(spark, data_dir))


def top_apps_by_spend_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten apps with the highest advertiser spend in each province."""
    return ops.top_apps_by_spend(ad_log(spark, data_dir), 10)
