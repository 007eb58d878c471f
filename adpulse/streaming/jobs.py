"""Streaming versions of the app report, hourly regional counts and the profile store.

Each job reads the ad log as a Parquet file stream and writes through
``foreachBatch`` with an idempotent sink, so a restart from the checkpoint
location replays at most the last micro-batch and never counts a row twice:

* the app report runs in complete mode and overwrites the (small) report;
* hourly counts and profile weights are aggregated for each micro-batch and
  written under its batch id; readers sum those parts. No state grows
  between batches and no row is too late to count.

Calling a job processes everything available (``availableNow``) and returns
the current result; call it again after new files arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from adpulse.functions.metrics import COUNT_METRICS, MONEY_METRICS, metric_aggregates, rate_columns
from adpulse.functions.text import hour_of
from adpulse.operators import tagging
from adpulse.plans.kpi_sql import kpi_sql
from adpulse.plans.tagging import app_dict, stopwords
from adpulse.schema import AD_LOG_SCHEMA, DEVICE_ID_COLUMNS
from adpulse.session import scratch_path
from adpulse.sinks import profile_store
from adpulse.sources.tables import read_table, table_path

TOTALS = "user_id string, tag string, weight long, batch_id long"
# Micro-batches between compactions of the streaming profile totals.
COMPACT_EVERY = 50

STREAM_KPI_BY_APP_SQL = kpi_sql("appname", "appname")
STREAM_HOURLY_REGION_COUNTS_SQL = """
SELECT substr(requestdate, 1, 13) || ':00:00' AS hour, provincename, count(*) AS ct FROM ad_log
WHERE regexp_matches(requestdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
GROUP BY ALL
"""


def _as_glob(path: str) -> str:
    """A glob matching exactly ``path``: the file source accepts a single file only through a glob."""
    if any(ch in path for ch in "*?[{"):
        return path
    stem = path.rstrip("/")
    return f"{stem[:-1]}[{stem[-1]}]"


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ad log at ``path`` (a file, a folder or a glob) as a stream of new files."""
    reader = spark.readStream.schema(AD_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


def _run(stream_writer, checkpoint_location: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _locations(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if (output and checkpoint) else scratch_path(spark, name)
    return output or f"{base}/output", checkpoint or f"{base}/checkpoint"


def stream_kpi_by_app(
    spark: SparkSession,
    data_dir: str,
    log_path: str | None = None,
    output_path: str | None = None,
    checkpoint_location: str | None = None,
) -> DataFrame:
    """Keep the per-app funnel and spend report current as ad events arrive."""
    output_path, checkpoint_location = _locations(spark, "stream_kpi_by_app", output_path, checkpoint_location)
    events = read_log_stream(spark, log_path or table_path(data_dir, "ad_log"))
    report = events.groupBy("appname").agg(*metric_aggregates()).select(
        "appname", *COUNT_METRICS, *MONEY_METRICS, *rate_columns()
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    _run(report.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_location)
    return spark.read.parquet(output_path)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def stream_hourly_region_counts(
    spark: SparkSession,
    data_dir: str,
    log_path: str | None = None,
    output_path: str | None = None,
    checkpoint_location: str | None = None,
) -> DataFrame:
    """Event-time hourly counts per province; every row counts, however late it comes."""
    output_path, checkpoint_location = _locations(spark, "stream_hourly_region_counts", output_path, checkpoint_location)
    events = read_log_stream(spark, log_path or table_path(data_dir, "ad_log")).select("requestdate", "provincename")

    def publish(batch: DataFrame, batch_id: int) -> None:
        hours = batch.select(hour_of(F.col("requestdate")).alias("hour"), "provincename").where(F.col("hour").isNotNull())
        _write_batch(hours.groupBy("hour", "provincename").agg(F.count(F.lit(1)).alias("ct")), output_path, batch_id)

    _run(events.writeStream.foreachBatch(publish), checkpoint_location)
    parts = spark.read.schema("hour string, provincename string, ct long").parquet(output_path)
    return parts.groupBy("hour", "provincename").agg(F.sum("ct").alias("ct"))


def stream_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = dt.date(2026, 6, 7),
    log_path: str | None = None,
    store_path: str | None = None,
    checkpoint_location: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Maintain day ``day`` of the profile store as ad events arrive; returns the store.

    Without ``store_path`` a new store is started from the folder's
    ``profile_snapshots`` table in the checkpoint folder. Every
    ``compact_every`` batches the running totals are compacted into one
    snapshot, so later batches read that snapshot and the few newer changes
    instead of every earlier batch.
    """
    base = scratch_path(spark, "stream_profile_upsert")
    if store_path is None:
        store_path = f"{base}/store"
        seed = read_table(spark, data_dir, "profile_snapshots").select("user_id", "snapshot_date", "tags")
        seed.write.partitionBy("snapshot_date").parquet(store_path)
    checkpoint_location = checkpoint_location or f"{base}/checkpoint"
    totals_path = f"{checkpoint_location}/totals"

    side = tagging_dictionaries(spark, data_dir)
    log = read_log_stream(spark, log_path or table_path(data_dir, "ad_log"))
    log = log.select(*tagging.TAG_INPUTS, "long", "lat", *DEVICE_ID_COLUMNS)

    base_path = f"{checkpoint_location}/totals_base"

    def publish(batch: DataFrame, batch_id: int) -> None:
        events = tagging.identified_events(batch, "user_id")
        tagged = tagging.with_tags(events, side["apps"], side["stopwords"], side["areas"])
        weights = tagged.select("user_id", F.explode("tags").alias("tag")).groupBy("user_id", "tag")
        _write_batch(weights.agg(F.count(F.lit(1)).alias("weight")), totals_path, batch_id)
        seen = _totals_so_far(spark, totals_path, base_path, batch_id)
        users = spark.read.schema(TOTALS).parquet(totals_path).where(F.col("batch_id") == batch_id).select("user_id").distinct()
        profile_store.write_day(spark, store_path, _summed(seen.join(users, "user_id", "left_semi")), day)
        if compact_every and batch_id % compact_every == compact_every - 1:
            snapshot = _summed(seen)
            (
                snapshot.withColumn("upto", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("upto")
                .parquet(base_path)
            )

    _run(log.writeStream.foreachBatch(publish), checkpoint_location)
    return profile_store.read_store(spark, store_path)


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy("user_id", "tag").agg(F.sum("weight").alias("weight"))


def _totals_so_far(spark: SparkSession, totals_path: str, base_path: str, batch_id: int) -> DataFrame:
    """Per-batch totals up to ``batch_id``: the latest compacted snapshot plus newer changes."""
    changes = spark.read.schema(TOTALS).parquet(totals_path).where(F.col("batch_id") <= batch_id)
    try:
        bases = spark.read.parquet(base_path).where(F.col("upto") <= batch_id)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return changes
    upto = bases.agg(F.max("upto")).first()[0]
    if upto is None:
        return changes
    base = bases.where(F.col("upto") == upto).select(
        "user_id", "tag", "weight", F.col("upto").alias("batch_id")
    )
    return changes.where(F.col("batch_id") > upto).unionByName(base)


def tagging_dictionaries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The app dictionary, stop words and area dictionary of a data folder."""
    return {
        "apps": app_dict(spark, data_dir),
        "stopwords": stopwords(spark, data_dir),
        "areas": read_table(spark, data_dir, "business_areas"),
    }
