"""Writer of the dated profile store, partitioned by ``snapshot_date``.

Only the run day's partition is rewritten (dynamic partition overwrite),
so other days are never touched, and the write is idempotent: rerunning it
with the same profiles leaves the store unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from adpulse.operators.profiles import day_partition
from adpulse.session import checkpoint_root

STORE_SCHEMA = "user_id string, snapshot_date date, tags string"


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store at ``path``, or an empty store when it does not exist yet."""
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(path).select("user_id", "snapshot_date", "tags")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORE_SCHEMA)


def write_day(spark: SparkSession, path: str, profiles: DataFrame, day: dt.date) -> None:
    """Replace day ``day`` of the store at ``path`` with the upserted rows.

    The day's new contents are checkpointed first, so the write does not read
    the partition it overwrites.
    """
    checkpoint_root(spark)
    current = read_store(spark, path).where(F.col("snapshot_date") == F.lit(day))
    rows = day_partition(current, profiles, day).checkpoint(eager=True)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )
