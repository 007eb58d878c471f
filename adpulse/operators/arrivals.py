"""Late arrivals: events whose time lies well before what a log file already showed.

Within one file, ordered by line position, a timed line is late when its
time is more than ``max_lag`` seconds before the greatest time of the
earlier timed lines. The running maximum is computed in two levels so one
huge file is not sorted in a single task: lines are cut into fixed-size
chunks of the line order; each chunk's maximum is taken, the maxima of
earlier chunks are combined per file (a small table), and each chunk then
runs its own window over its rows, seeded with that prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.text import EXACT_DATETIME_PATTERN

CHUNK_LINES = 1_000_000


def naive_seconds(text: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of an exact ``yyyy-MM-dd HH:mm:ss`` text, no time zone."""
    exact = F.when(text.rlike(EXACT_DATETIME_PATTERN), text)
    y, mo, d = (exact.substr(1, 4).cast("int"), exact.substr(6, 2).cast("int"), exact.substr(9, 2).cast("int"))
    h, mi, s = (exact.substr(12, 2).cast("int"), exact.substr(15, 2).cast("int"), exact.substr(18, 2).cast("int"))
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    days = F.unix_date(ts.cast("date"))
    return days.cast("bigint") * 86400 + h * 3600 + mi * 60 + s


def late_arrivals(timed: DataFrame, max_lag: int = 3600, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Per ``source_file``: lines, timed lines, late lines and the largest lag of a late line.

    ``timed`` has ``source_file``, ``line_id`` (file order) and ``t`` (seconds, NULL when untimed).
    """
    rows = timed.withColumn("chunk", F.floor(F.col("line_id") / chunk_lines))
    chunk_max = rows.groupBy("source_file", "chunk").agg(F.max("t").alias("chunk_max"))
    before = Window.partitionBy("source_file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select("source_file", "chunk", F.max("chunk_max").over(before).alias("prefix_max"))
    inside = Window.partitionBy("source_file", "chunk").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.join(prefix, ["source_file", "chunk"], "left").select(
        "source_file", "t", F.greatest(F.max("t").over(inside), F.col("prefix_max")).alias("seen_max")
    )
    lag = F.col("seen_max") - F.col("t")
    late = F.coalesce(lag > max_lag, F.lit(False))
    return seen.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("t").alias("timed"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, lag)).alias("max_lag_seconds"),
    )
