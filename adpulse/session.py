"""Session helpers: the shared checkpoint folder and job-level settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Scans of large inputs aim at this many tasks.
SCAN_TASKS = 50_000


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which
    writes reliably to this folder so a lost executor costs one round, not
    the whole history. The folder must be shared storage on a cluster, so a
    cluster session without the setting is refused. A local session then uses
    a ``_checkpoints`` folder in its warehouse.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run's intermediate tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to shared scratch and read back, so that later steps neither repeat nor lose it."""
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def output_or_scratch(spark: SparkSession, path: str | None, label: str) -> str:
    """``path`` when given, else a fresh folder under the checkpoint root for this run's output."""
    return path or scratch_path(spark, label)


def large_input_settings(
    input_bytes: int, total_cores: int, shuffled_bytes: int | None = None, partition_bytes: int = 128 << 20
) -> dict[str, str]:
    """Session settings sized for one run over ``input_bytes`` on ``total_cores`` cores.

    Post-shuffle partitions hold about ``partition_bytes`` of ``shuffled_bytes``:
    what is left after column pruning and partial aggregation, by default a
    twentieth of the input. Scan splits grow from ``partition_bytes`` to at most
    1 GB, which keeps the number of shuffle blocks within a driver's reach. AQE
    coalesces small partitions, splits skewed join partitions and turns joins
    into broadcasts when a side is measured small. Pass the result to
    ``SparkSession.builder.config(map=...)``.
    """
    shuffled = input_bytes // 20 if shuffled_bytes is None else shuffled_bytes
    partitions = max(2 * total_cores, -(-shuffled // partition_bytes))
    split = min(max(partition_bytes, input_bytes // SCAN_TASKS), 1 << 30)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }
