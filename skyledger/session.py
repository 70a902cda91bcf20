"""Session helpers: time zone, scratch locations and table roots."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Every timestamp in the warehouse is an instant; wall-clock arithmetic
# (zone shifts, day buckets) is only well defined in a UTC session.
SESSION_ZONE = "UTC"
# Files that a task keeps open at once while it writes a partitioned table. Up
# to that many partitions are written as the rows come, without a sort.
OPEN_FILES = 32
# Pieces that a shuffle of warehouse rows is cut into. Adaptive execution joins
# small ones, so they only keep the tasks of large tables from growing. Above
# 200, Spark would hold the rows of a task in memory to sort them by piece.
SHUFFLE_PIECES = 200


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the warehouse relies on, without touching others."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))
    return spark


def cut_shuffles_finely(spark: SparkSession) -> SparkSession:
    """Let the number of tasks after a shuffle follow the size of its rows; a larger number set by the user stays."""
    pieces = max(SHUFFLE_PIECES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(pieces))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Lineage cuts and warehouse scratch tables live there so that they survive
    lost executors. A session without the setting is a local one (tests);
    only then a private folder is created and registered.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    import tempfile

    local = tempfile.mkdtemp(prefix="skyledger-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's warehouse tables under the shared root."""
    return f"{checkpoint_root(spark)}/skyledger/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once under the session's shared folder and read back.

    Later steps read the table instead of repeating the work behind it, also
    after an executor is lost.
    """
    path = new_run_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")
