"""Ingest that can safely run again: lines that were delivered before add nothing to the stored log.

Each stored event carries a fingerprint of its fields beside the file and line it came from. The log itself thus
tells a later run what it holds, also after a run that stored only part of its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.schema import AD_LOG_WIDTH
from adpulse.sources import raw_log
from adpulse.sources.tables import has_files, read_ad_log

ORIGIN = ["event_key", "line_id", "source_file"]


def add_deliveries(lines: DataFrame, log_path: str) -> None:
    """Append the events of ``lines`` (line_id, source_file, value) that the typed log at ``log_path`` lacks.

    Events are equal if their first 85 fields are, as text. One that is delivered several times is stored once, from the line with the least ``line_id``.
    """
    spark = lines.sparkSession
    event = F.substring_index("value", ",", AD_LOG_WIDTH)
    kept = lines.where(raw_log.is_kept(F.col("value"))).select(F.unhex(F.md5(event)).alias("event_key"), "line_id", "source_file", event.alias("value"))
    # Keys that the log has drop out first. The least line of each key is aggregated before and after the shuffle.
    if has_files(spark, log_path):
        kept = kept.join(spark.read.parquet(log_path).select("event_key"), "event_key", "left_anti")
    first = kept.groupBy("event_key").agg(F.min(F.struct("line_id", "source_file", "value")).alias("e")).select("event_key", "e.*")
    typed = first.select(*ORIGIN, *raw_log.coerce_numeric_columns(raw_log.fields(F.col("value"))))
    typed.write.mode("append").parquet(log_path)


def delivery_report(lines: DataFrame, log_path: str) -> DataFrame:
    """Lines, kept lines, and events credited in the stored log, for each ``source_file`` of ``lines``."""
    added = read_ad_log(lines.sparkSession, log_path).groupBy("source_file").agg(F.count(F.lit(1)).alias("added"))
    counts = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), F.count_if(raw_log.is_kept(F.col("value"))).alias("kept"))
    return counts.join(added, "source_file", "left").select("source_file", "lines", "kept", F.coalesce("added", F.lit(0)).alias("added"))
