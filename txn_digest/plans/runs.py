"""Confirmation runs: digests for a schedule of runs, wrapped as outbox messages.

A run at ``as_of`` confirms SIPs submitted in ``[as_of - days, as_of]`` and
lump sums traded on the days ``date(as_of) - days .. date(as_of)``. The
outbox is a Parquet table partitioned by ``account``, ``run_date`` and ``series``
(confirmations, reminders and so on); a run replaces only its own partitions of its
own series, and its message ids are content hashes, so writing a run again leaves
the same rows.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import CONTENT_TYPE, LUMPSUM_SUBJECT, SIP_SUBJECT, RunConfig, Schedule
from ..functions.text import message_id
from ..operators.digests import account_shares, lumpsum_digests, run_digest_table, sip_digests

OUTBOX_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("investor", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("n_items", T.LongType()),
    T.StructField("deliverable", T.BooleanType()),
])
OUTBOX_COLUMNS = tuple(f.name for f in OUTBOX_SCHEMA.fields)
COMPLETED_RUNS = "_completed_runs"
CONFIRMATIONS = "confirmations"


def union_messages(*digests: DataFrame) -> DataFrame:
    """All kinds of digests in one table; a recipient of two kinds gets two."""
    out = digests[0]
    for d in digests[1:]:
        out = out.unionByName(d)
    return out


def run_digests(clients: DataFrame, sips: DataFrame, lumpsums: DataFrame, schedule: Schedule,
                config: RunConfig = RunConfig(), shares: DataFrame | None = None) -> DataFrame:
    """SIP and lump-sum digests of every run in ``schedule``.

    By default both kinds share one join to the master and one grouping, and with ``shares``
    the digests come dealt by account; in compatibility mode each kind runs its
    own plan, as their rules differ.
    """
    if not config.compat:
        return run_digest_table(clients, sips, lumpsums, schedule, config, shares)
    return union_messages(sip_digests(clients, sips, schedule, config, compat=True),
                          lumpsum_digests(clients, lumpsums, schedule, config, compat=True))


def digest_id() -> Column:
    """The id of a digest's message, from what tells digests apart."""
    return message_id(F.col("account"), F.date_format("run_date", "yyyy-MM-dd"), F.col("kind"),
                      F.col("investor"), F.col("to_address"))


def build_envelope(digests: DataFrame, accounts: DataFrame, subject: str | None = None, keep=()
                   ) -> DataFrame:
    """Wrap digests as messages from their account's sender address, with the
    subject of their transactions unless one is given. ``keep`` names further columns.

    ``accounts`` has one row per distributor and does not grow with the
    transaction volume, so it is broadcast.
    """
    senders = accounts.select("account", F.col("sender_email").alias("from_address"))
    d = digests.join(F.broadcast(senders), "account", "left")
    subject = F.lit(subject) if subject else F.when(
        F.col("kind").startswith("lumpsum"), LUMPSUM_SUBJECT).otherwise(SIP_SUBJECT)
    return d.select("account", "run_date", digest_id().alias("message_id"), "kind", "investor",
                    "from_address", "to_address", subject.alias("subject"),
                    F.lit(CONTENT_TYPE).alias("content_type"), "body", "n_items", "deliverable", *keep)


def write_partitioned(df: DataFrame, path: str, partition_by=("account", "run_date"),
                      run_dates=(), dealt: bool = False, **within: str) -> None:
    """Write ``df`` replacing only the partitions it holds and those of ``run_dates``.

    A partition that an earlier attempt at one of these runs wrote and ``df`` lacks is
    emptied; ``within`` limits this to partitions with the given values, such as a ``series``. So a rerun
    withdraws what no longer holds, other runs stay as they are, and a write that is
    cut short is made good by the next. There is at most one such partition per
    account and run.

    The ``rebalance`` hint shuffles rows by the first partition column so each
    output partition is written by few tasks (few files), while AQE splits
    what is too large for one task, such as a big account, over several tasks
    and packs small ones together. A client's rows of all runs stay side by side, which
    compresses better than dealing them by run as well. Rows that come ``dealt`` in this
    way already are written where they are.

    Where these runs have written nothing yet, there is nothing to replace and the
    partitions are added as they are, which spares the driver a step for each.
    """
    old = _written(df, path, partition_by, run_dates, within) if run_dates else {}
    held = df.persist(StorageLevel.MEMORY_AND_DISK) if old else None  # for its keys, then its rows
    try:
        if held is not None:
            df = held
            for key in df.select(*partition_by).distinct().collect():
                old.pop(tuple(key), None)
        placed = df if dealt else df.hint("rebalance", partition_by[0])
        (placed.sortWithinPartitions(*partition_by)
         .write.mode("append" if run_dates and held is None else "overwrite")
         .option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(*partition_by).parquet(path))
        for folder in old.values():
            (df.drop(*partition_by).limit(0).coalesce(1).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").parquet(folder))
    finally:
        if held is not None:
            held.unpersist()


def _written(df: DataFrame, path: str, partition_by, run_dates, within: dict[str, str]) -> dict[tuple, str]:
    """The partitions with rows that these runs wrote before, and their folders."""
    try:
        rows = df.sparkSession.read.schema(df.schema).parquet(path).where(F.col("run_date").isin(list(run_dates)))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    for column, value in within.items():
        rows = rows.where(F.col(column) == value)
    files = rows.groupBy(*partition_by).agg(F.min("_metadata.file_path").alias("file")).collect()
    return {tuple(r[c] for c in partition_by): unquote(r["file"]).rpartition("/")[0] for r in files}


def write_outbox(messages: DataFrame, path: str, run_dates=(), series: str = CONFIRMATIONS,
                 dealt: bool = False) -> None:
    """Write a series of messages of ``run_dates`` into the outbox at ``path``, replacing all
    that these runs wrote of it before. ``dealt`` is as for :func:`write_partitioned`."""
    write_partitioned(messages.select(*OUTBOX_COLUMNS, F.lit(series).alias("series")), path,
                      ("account", "run_date", "series"), run_dates, dealt, series=series)


def read_outbox(spark: SparkSession, path: str, run_dates=None, series: str | None = CONFIRMATIONS) -> DataFrame:
    """Read a series of the outbox, or all with None, with its declared schema, optionally
    only some runs."""
    df = spark.read.schema(T.StructType([*OUTBOX_SCHEMA.fields, T.StructField("series", T.StringType())])).parquet(path)
    if series is not None:
        df = df.where(F.col("series") == series)
    if run_dates is not None:
        df = df.where(F.col("run_date").isin(list(run_dates)))
    return df.select(*OUTBOX_COLUMNS)


def _write_runs(clients: DataFrame, sips: DataFrame, lumpsums: DataFrame, accounts: DataFrame,
                out: str, schedule: Schedule, config: RunConfig) -> None:
    """Compute the messages of a schedule's runs and write them into the outbox at ``out``."""
    shares = None if config.compat else account_shares(sips, lumpsums)
    messages = build_envelope(run_digests(clients, sips, lumpsums, schedule, config, shares), accounts)
    write_outbox(messages, out, schedule.run_dates(), dealt=shares is not None)


def weekly_outbox_run(clients: DataFrame, sips: DataFrame, lumpsums: DataFrame,
                      accounts: DataFrame, out: str, config: RunConfig = RunConfig()) -> DataFrame:
    """One run: compute its messages, write them into the outbox at ``out`` and
    return the run's rows as written."""
    _write_runs(clients, sips, lumpsums, accounts, out, Schedule.single(config.as_of), config)
    return read_outbox(accounts.sparkSession, out, [config.run_date])


def completed_runs(spark: SparkSession, out: str) -> set:
    """Run dates recorded as fully written in the outbox at ``out``."""
    log = os.path.join(out, COMPLETED_RUNS)
    try:
        rows = spark.read.schema("run_date date").parquet(log).distinct().collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return set()
        raise
    return {r.run_date for r in rows}


def _record_runs(spark: SparkSession, out: str, run_dates) -> None:
    rows = [(d,) for d in run_dates]
    (spark.createDataFrame(rows, "run_date date").coalesce(1)
     .write.mode("append").parquet(os.path.join(out, COMPLETED_RUNS)))


def backfill(clients: DataFrame, sips: DataFrame, lumpsums: DataFrame, accounts: DataFrame,
             out: str, schedule: Schedule, config: RunConfig = RunConfig(),
             runs_per_job: int = 13, stop_after=None) -> DataFrame:
    """Write every run of ``schedule`` into the outbox, resuming after a stop.

    Runs already recorded as complete are skipped. Pending runs are computed
    in contiguous batches, each one pass over the tables; a batch's partitions
    are replaced and only then recorded, so a batch cut short is rewritten
    identically on restart and no run appears twice. ``stop_after`` ends the
    job after that many batches, as an operator would stop it.
    """
    spark = accounts.sparkSession
    done = completed_runs(spark, out)
    pending = [k for k in range(schedule.n_runs) if schedule.as_of(k).date() not in done]
    batches: list[list[int]] = []
    for k in pending:
        if batches and batches[-1][-1] == k - 1 and len(batches[-1]) < runs_per_job:
            batches[-1].append(k)
        else:
            batches.append([k])
    for i, batch in enumerate(batches):
        if stop_after is not None and i >= stop_after:
            break
        part = Schedule(schedule.as_of(batch[0]), schedule.as_of(batch[-1]), schedule.every_days)
        _write_runs(clients, sips, lumpsums, accounts, out, part, config)
        _record_runs(spark, out, part.run_dates())
    return read_outbox(spark, out, schedule.run_dates())
