"""Session set-up and the shared folder for the tables that jobs write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "txn_digest",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC wall-clock, AQE with
    skew-join splitting, dynamic partition overwrite, and runtime bloom
    filters, which pre-filter a large join side (the client master) by the
    keys of a selective one (a week of transactions) before the shuffle.
    Streaming state (the SIP registry keeps every registration) lives in
    RocksDB off the JVM heap; its partition count is fixed by a stream's
    checkpoint at the first run, from ``spark.sql.shuffle.partitions``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.sql.optimizer.runtime.bloomFilter.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings whose values change results.

    Report times are naive wall-clock values, so the session must read them in
    UTC; partitioned writes must replace only the partitions a run produces.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where jobs keep what they write.

    It comes from the session's checkpoint directory (``spark.checkpoint.dir``).
    Only a local session without one gets a fresh folder of its own; a cluster
    must name a shared folder, since executors cannot see a machine's /tmp.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="txn-digest-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        current = sc.getCheckpointDir()
    return current


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one job's outputs."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back, for tables
    that several steps read and for join sides that Spark should be able to split."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
