"""Read the stored tables of a data folder by name.

Each table is one Parquet dataset named ``<name>.parquet`` under the folder.
Reading with ``select`` of only the needed columns lets Spark prune the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The named table of ``data_dir`` as a DataFrame (schema from Parquet)."""
    return spark.read.parquet(table_path(data_dir, name))


def has_files(spark: SparkSession, path: str) -> bool:
    """True when a Parquet dataset at ``path`` has a data file directly in its folder."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"), "*.parquet")
    return bool(pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern))


def business_areas(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The area dictionary at ``path``, as a dictionary build wrote it, or else the folder's own."""
    return spark.read.parquet(path) if path else read_table(spark, data_dir, "business_areas")


def _folder_keys(spark: SparkSession, path: str) -> list[str]:
    """The columns that a log at ``path`` keeps in folder names, outermost first."""
    keys: list[str] = []
    pattern = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    while found := files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(pattern, "*=*")):
        keys.append(found[0].getPath().getName().partition("=")[0])
        pattern = found[0].getPath()
    return keys


def read_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored ad log at ``path``, flat or with folders by province and city, in schema order after other columns.

    Text stays text in folder names ('007'), and an empty value, which such a folder stores as
    the default partition, is '' again as ingest produced it.
    """
    keys = _folder_keys(spark, path)
    df = spark.read.parquet(path)
    if keys:
        extra = [f for f in df.schema.fields if f.name not in AD_LOG_COLUMNS]
        df = spark.read.schema(T.StructType(extra + list(AD_LOG_SCHEMA.fields))).parquet(path)
    present = [c for c in df.columns if c not in AD_LOG_COLUMNS] + [c for c in AD_LOG_COLUMNS if c in df.columns]
    return df.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) if c in keys else F.col(c) for c in present))


def ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ad_log(spark, table_path(data_dir, "ad_log"))
