"""Funnel and spend reports over the ad log.

Every report is ``groupBy(keys).agg(metrics)``: Spark aggregates each input
partition first (partial aggregation), so only one row per key and partition
crosses the shuffle, however skewed the keys are. NULL keys form their own
group and text keys compare exactly, as ``groupBy`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.metrics import (
    COUNT_METRICS,
    METRIC_COLUMNS,
    MONEY_METRICS,
    metric_aggregates,
    rate_columns,
)
from adpulse.functions.text import day_of, hour_of

# The inputs the metric expressions read.
METRIC_INPUTS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]

# The seven standard report dimensions: name -> grouping columns.
DIMENSIONS: dict[str, list[str]] = {
    "region": ["provincename", "cityname"],
    "carrier": ["ispname"],
    "network": ["networkmannername"],
    "device_type": ["devicetype"],
    "os": ["client"],
    "app": ["appname"],
    "channel": ["adplatformkey"],
}


def kpi_report(log: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Keys followed by the eleven metrics, one row per distinct key tuple."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    agg = log.groupBy(*key_cols).agg(*metric_aggregates())
    names = [c for c in agg.columns if c not in METRIC_COLUMNS]
    return agg.select(*names, *COUNT_METRICS, *MONEY_METRICS, *rate_columns())


def sql_over_log(log: DataFrame, sql: str, view: str = "ad_log") -> DataFrame:
    """Run a SQL statement over ``log`` registered as the temporary view ``view``.

    Catalyst plans the statement exactly as the equivalent DataFrame calls,
    with the same pruning and pushdown.
    """
    log.createOrReplaceTempView(view)
    return log.sparkSession.sql(sql)


def region_counts(log: DataFrame) -> DataFrame:
    """Row count per (provincename, cityname), repeats included."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct"))


def kpi_by_region_day(log: DataFrame) -> DataFrame:
    """Metrics per (event day, province); rows without an exact timestamp have day NULL."""
    return kpi_report(log, [day_of(F.col("requestdate")).alias("day"), "provincename"])


def kpi_by_app_day(log: DataFrame) -> DataFrame:
    """Metrics per (event day, raw app name); rows without an exact timestamp have day NULL."""
    return kpi_report(log, [day_of(F.col("requestdate")).alias("day"), "appname"])


def kpi_by_hour(log: DataFrame) -> DataFrame:
    """Metrics per event hour ``yyyy-MM-dd HH:00:00``; NULL for rows without an exact time."""
    return kpi_report(log, [hour_of(F.col("requestdate")).alias("hour")])


def kpi_all_dimensions(log: DataFrame) -> DataFrame:
    """All seven reports in one long table ``(dimension, key1, key2, metrics...)``.

    The log is expanded once per dimension with ``explode`` of a fixed
    seven-entry array, so the scan happens once and one shuffle carries the
    partial aggregates of all seven reports.
    """
    entries = []
    for name, cols in DIMENSIONS.items():
        key1 = F.col(cols[0]).cast("string")
        key2 = F.col(cols[1]).cast("string") if len(cols) > 1 else F.lit(None).cast("string")
        entries.append(F.struct(F.lit(name).alias("dimension"), key1.alias("key1"), key2.alias("key2")))
    needed = sorted({c for cols in DIMENSIONS.values() for c in cols} | set(METRIC_INPUTS))
    expanded = log.select(*needed, F.explode(F.array(*entries)).alias("d")).select(
        "d.dimension", "d.key1", "d.key2", *METRIC_INPUTS
    )
    return kpi_report(expanded, ["dimension", "key1", "key2"])


def top_apps_by_spend(log: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` apps by advertiser spend within each province.

    Spend per (province, app) is aggregated first (partial aggregation keeps
    the shuffle to one row per pair and partition); only the much smaller
    aggregate is then ranked per province.
    """
    billable_bid = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("isbid") == 1)
    spend = log.groupBy("provincename", "appid").agg(
        (F.sum(F.when(billable_bid, F.coalesce(F.col("adpayment"), F.lit(0.0))).otherwise(0.0))
         / 1000).alias("consume_count")
    )
    w = Window.partitionBy("provincename").orderBy(
        F.col("consume_count").desc(), F.col("appid").asc_nulls_last()
    )
    return (
        spend.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("provincename", F.col("rank").cast("int"), "appid", "consume_count")
    )
