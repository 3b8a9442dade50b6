"""Structured Streaming jobs over landed export rows.

Each job reads a landed table's folder as a file stream (new Parquet files
are new rows) and records its progress in a checkpoint. Keyed state (the
registry, daily counts) lives in Spark's state store, and each micro-batch
writes only the keys it changed; alerts and confirmations are deduplicated
against what earlier batches wrote. Every batch writes its own ``batch_id``
partition, so a batch replayed after a restart changes nothing.

``trigger_once=True`` drains what has landed and stops (a scheduled job);
otherwise the query keeps running and is returned to the caller.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import PURCHASE_TYPE
from ..functions.text import parse_amount_text, parse_date_day, parse_date_text
from ..operators import digests as D
from ..operators import ledger as L
from ..session import prepare
from ..sources.tables import as_timestamps


def landed_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """Rows of ``<folder>/<table>*.parquet`` as they land, whether each is one file or a
    folder of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(folder, f"{table}*.parquet"))


def _run(stream: DataFrame, handler, checkpoint: str, trigger_once: bool):
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger_once)


def _start(writer, trigger_once: bool):
    if trigger_once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _written(spark: SparkSession, sink: str) -> DataFrame | None:
    """What the batches so far wrote to ``sink``, or None if no batch had any rows."""
    if not _exists(spark, sink):
        return None
    try:
        return spark.read.parquet(sink)
    except AnalysisException as err:
        if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def _write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write a batch's rows as the sink's ``batch_id`` partition, replacing it."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(sink))


class ChangeLog:
    """Per-batch changes of a keyed state, stored as ``batch_id`` partitions.

    Each batch writes the full current state of the keys it changed; the
    state of a key is its row from the latest batch, so a batch's write is
    proportional to what changed, and a replayed batch rewrites its own
    partition identically.
    """

    def __init__(self, spark: SparkSession, path: str, keys):
        self.spark, self.path, self.keys = spark, path, list(keys)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        _write_batch(changes, self.path, batch_id)

    def state(self) -> DataFrame | None:
        """The latest row of every key, or None before the first batch."""
        log = _written(self.spark, self.path)
        if log is None:
            return None
        values = [c for c in log.columns if c not in self.keys + ["batch_id"]]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return latest.select(*self.keys, *[F.col("_v")[c].alias(c) for c in values])


def keep_registry_current(spark: SparkSession, folder: str, schema: T.StructType, out: str,
                          trigger_once: bool = True, files_per_batch: int | None = None):
    """Keep a SIP registry current from landed SIP rows.

    Spark's state store holds each registration's merged state (latest
    listing, first export time, the set of sheet rows listing it) and, in
    update mode, each batch emits only the registrations it changed, which
    are written to the registry's change log. Merging by max, min and set
    union makes re-landed rows change nothing.
    """
    prepare(spark)
    registry = ChangeLog(spark, os.path.join(out, "registry"), ["sip_reg_no"])
    rows = as_timestamps(landed_stream(spark, folder, "sip_registrations", schema,
                                       files_per_batch))
    state = rows.groupBy("sip_reg_no").agg(
        F.max(F.struct("exported_at", "source_file", "row_no", *L.SIP_VALUES)).alias("chosen"),
        F.min("exported_at").alias("edge_exported_at"),
        F.collect_set(F.struct("source_file", "row_no")).alias("listings"))
    writer = (state.writeStream.outputMode("update").foreachBatch(registry.write)
              .option("checkpointLocation", os.path.join(out, "_checkpoint")))
    query = _start(writer, trigger_once)
    return query if query is not None else registry


def alert_large_purchases(spark: SparkSession, folder: str, schema: T.StructType, out: str,
                          minimum=10000, trigger_once: bool = True,
                          files_per_batch: int | None = None):
    """Keep one alert per large purchase order, with the values of its earliest
    qualifying listing, in the change log ``out/alerts``.

    The state store holds each order's earliest listing. An export that lands late
    but lists an order earlier corrects the order's alert instead of adding another.
    """
    prepare(spark)
    log = ChangeLog(spark, os.path.join(out, "alerts"), ["order_no"])
    rows = (as_timestamps(landed_stream(spark, folder, "lumpsum_txns", schema, files_per_batch))
            .withColumn("amount", parse_amount_text("investment_amt"))
            .where((F.col("txn_type") == PURCHASE_TYPE)
                   & (F.col("amount") >= F.lit(minimum).cast("decimal(18,2)"))))
    first = F.struct("exported_at", "source_file", "row_no", "account", "ucc", "scheme",
                     "amount", parse_date_day("txn_date").alias("txn_day"))
    alerts = rows.groupBy("order_no").agg(F.min(first).alias("f")).select("order_no", "f.*")
    writer = (alerts.writeStream.outputMode("update").foreachBatch(log.write)
              .option("checkpointLocation", os.path.join(out, "_checkpoint")))
    query = _start(writer, trigger_once)
    return query if query is not None else log


def count_daily_submissions(spark: SparkSession, folder: str, schema: T.StructType, out: str,
                            late_days: int = 7, trigger_once: bool = True,
                            files_per_batch: int | None = None):
    """Daily SIP submission counts per account, by submission (event) time.

    A row counts when it was exported within ``late_days`` of its submission;
    later rows are dropped as too late. The state store keeps a count per
    (account, submission day, registration). There is no watermark: one mistyped
    future date would move it on and shut out every valid row after it. Changed
    counts are written to a change log per batch.
    """
    prepare(spark)
    log = ChangeLog(spark, os.path.join(out, "state"), ["account", "day_window", "sip_reg_no"])
    rows = (as_timestamps(landed_stream(spark, folder, "sip_registrations", schema,
                                        files_per_batch))
            .withColumn("s", parse_date_text("submission_date"))
            .where(F.col("s").isNotNull()
                   & (F.col("exported_at") <= F.col("s") + F.make_dt_interval(F.lit(late_days)))))
    counts = (rows.groupBy("account", F.window("s", "1 day").alias("day_window"), "sip_reg_no")
              .agg(F.count(F.lit(1)).alias("n")))
    writer = (counts.writeStream.outputMode("update").foreachBatch(log.write)
              .option("checkpointLocation", os.path.join(out, "_checkpoint")))
    query = _start(writer, trigger_once)
    return query if query is not None else log


def daily_counts(state: DataFrame | None) -> DataFrame | None:
    """Per account and submission day: counted rows and distinct registrations."""
    if state is None:
        return None
    return (state.withColumn("day", F.to_date(F.col("day_window.start")))
            .groupBy("account", "day").agg(
                F.sum("n").cast("long").alias("n_rows"),
                F.count_distinct("sip_reg_no").alias("n_registrations")))


def confirm_on_arrival(spark: SparkSession, folder: str, schema: T.StructType,
                       clients: DataFrame, out: str, trigger_once: bool = True,
                       files_per_batch: int | None = None):
    """Confirm each SIP registration as the export listing it lands.

    Every batch takes the earliest listing of each registration that has a valid
    submission date, a client in the master and no confirmation yet, and writes one
    digest per recipient, dated by the day the export was made, to ``out/digests``,
    and the registration numbers to ``out/confirmed``. A registration whose client code
    matches nobody stays open until a later export corrects it. Both tables go to the
    batch's own ``batch_id`` partition, which a replay rewrites identically.
    """
    prepare(spark)
    digests_sink = os.path.join(out, "digests")
    keys_sink = os.path.join(out, "confirmed")
    rows = (as_timestamps(landed_stream(spark, folder, "sip_registrations", schema,
                                        files_per_batch))
            .withColumn("submitted_at", parse_date_text("submission_date"))
            .where(F.col("submitted_at").isNotNull()))

    def confirm(regs: DataFrame, batch_id: int) -> None:
        known = D.master_rows(clients).select("account", "ucc").distinct()
        listing = F.struct("exported_at", "source_file", "row_no")
        regs = regs.join(known, ["account", "ucc"], "left_semi")
        seen = _written(spark, keys_sink)
        if seen is not None:
            earlier = seen.where(F.col("batch_id") < batch_id).select("sip_reg_no")
            regs = regs.join(earlier, "sip_reg_no", "left_anti")
        regs = regs.groupBy("sip_reg_no").agg(
            F.min_by(F.struct(*[c for c in regs.columns if c != "sip_reg_no"]), listing).alias("r")
        ).select("sip_reg_no", "r.*").persist()
        try:
            pairs = (D.master_rows(clients).join(
                regs.select("account", "ucc", "sip_reg_no", "scheme", "installment_amt",
                            "start_date", F.to_date("exported_at").alias("run_date"),
                            F.col("source_file").alias("txn_file"),
                            F.col("row_no").alias("txn_row")),
                ["account", "ucc"], "inner"))
            _write_batch(D.group_digests(D.sip_items(pairs)), digests_sink, batch_id)
            _write_batch(regs.select("sip_reg_no"), keys_sink, batch_id)
        finally:
            regs.unpersist()

    query = _run(rows, confirm, os.path.join(out, "_checkpoint"), trigger_once)
    return query if query is not None else digests_sink
