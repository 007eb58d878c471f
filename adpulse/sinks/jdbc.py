"""JDBC sinks for report tables.

``append_table`` adds rows (a rerun adds them again); ``replace_table``
overwrites the table. Both use Spark's JDBC writer, which writes each
partition over its own connection; ``numPartitions`` in ``properties`` caps
the number of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    df.write.mode("append").jdbc(url, table, properties=dict(properties or {}))


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    df.write.mode("overwrite").jdbc(url, table, properties=dict(properties or {}))
