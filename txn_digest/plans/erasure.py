"""Erasing one client's data from what past runs stored.

Past runs leave an outbox and two snapshots of joined rows, the folders ``outbox``,
``sip_snapshot`` and ``lumpsum_snapshot`` of one store. Messages that hold items of the client are
built again from the snapshots' other rows, so nothing depends on how the landed tables look
today, and all other messages are kept as they were sent.

New partitions are first written aside, without the client, and then put in place. An
erasure that is stopped in between is finished by the next one, so no partition of other clients
is lost with it.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from ..config import RunConfig, Schedule
from ..functions.text import parse_amount_text
from ..operators import digests as D
from ..session import fresh_dir, prepare
from ..sources.snapshots import LUMPSUM_SNAPSHOT_SCHEMA, SIP_SNAPSHOT_SCHEMA, read_snapshot, write_snapshot
from ..sources.tables import Tables
from . import runs as R

SCHEMAS = {"outbox": R.OUTBOX_SCHEMA, "sip_snapshot": SIP_SNAPSHOT_SCHEMA, "lumpsum_snapshot": LUMPSUM_SNAPSHOT_SCHEMA}
PENDING = "name string, account string, run_date date"
RECIPIENT = ("run_date", "family", "investor", "email")


def store_runs(tables: Tables, store: str, schedule: Schedule, config: RunConfig = RunConfig()) -> None:
    """Write the messages of a schedule's runs and the joined rows behind them into ``store``."""
    clients, sips, lumpsums = tables.client_master, tables.sip_registrations, tables.lumpsum_txns
    R.backfill(clients, sips, lumpsums, tables.accounts, os.path.join(store, "outbox"), schedule, config)
    pairs = D.sip_pairs(clients, sips, schedule, config.days)
    write_snapshot(pairs.withColumnsRenamed({"txn_file": "sip_file", "txn_row": "sip_row"}),
                   os.path.join(store, "sip_snapshot"), SIP_SNAPSHOT_SCHEMA, schedule.run_dates())
    pairs = D.lumpsum_pairs(clients, lumpsums, schedule, config)
    write_snapshot(pairs.withColumns({"investment_amt": parse_amount_text("investment_amt"), "txn_date": F.col("txn_day")}),
                   os.path.join(store, "lumpsum_snapshot"), LUMPSUM_SNAPSHOT_SCHEMA, schedule.run_dates())


class RunStore:
    """The outbox and snapshots under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.aside = os.path.join(path, "erasure")

    def read(self, name: str, folder: str | None = None) -> DataFrame:
        path = os.path.join(folder or self.path, name)
        if name == "outbox" and folder is None:
            return R.read_outbox(self.spark, path)
        return read_snapshot(self.spark, path, SCHEMAS[name])

    def erase(self, account: str, ucc: str, accounts: DataFrame, config: RunConfig = RunConfig()) -> None:
        """Remove the client ``ucc`` of ``account``. Only partitions that hold the client are
        written again. An unknown client changes nothing."""
        self.finish()
        own = F.col("ucc").eqNullSafe(F.lit(ucc))
        rows = {name: self.read(name).where(F.col("account") == account) for name in ("sip_snapshot", "lumpsum_snapshot")}
        # At most one date for each run.
        dates = {name: [r.run_date for r in table.where(own).select("run_date").distinct().collect()]
                 for name, table in rows.items()}
        runs = sorted({day for days in dates.values() for day in days})
        if not runs:
            return
        items = _items(*[table.where(F.col("run_date").isin(runs)) for table in rows.values()], config)
        messages = self.read("outbox").where((F.col("account") == account) & F.col("run_date").isin(runs))
        new = {"outbox": _without(messages, items, own, accounts, config)}
        dates["outbox"] = [r.run_date for r in items.where(own).select("run_date").distinct().collect()]
        new |= {name: table.where(~own) for name, table in rows.items()}
        for name, table in new.items():
            (table.where(F.col("run_date").isin(dates[name])).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").parquet(os.path.join(self.aside, name)))
        self._set_pending([(name, account, day) for name, days in dates.items() for day in days])
        self.finish()

    def finish(self) -> None:
        """Put in place what an erasure has written aside, and empty that place."""
        try:
            pending = self.spark.read.schema(PENDING).parquet(os.path.join(self.aside, "pending")).collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        for name in SCHEMAS:
            days = [r.run_date for r in pending if r.name == name]
            if days:
                self._replace(name, next(r.account for r in pending), days)
        self._set_pending([])
        for name, schema in SCHEMAS.items():
            (self.spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").parquet(os.path.join(self.aside, name)))

    def _replace(self, name: str, account: str, days: list) -> None:
        rows, path, keys = self.read(name, self.aside), os.path.join(self.path, name), ["account", "run_date"]
        if name == "outbox":
            rows, keys = rows.withColumn("series", F.lit(R.CONFIRMATIONS)), [*keys, "series"]
            R.write_partitioned(rows, path, keys, days, account=account, series=R.CONFIRMATIONS)
        else:
            R.write_partitioned(rows, path, keys, days, account=account)

    def _set_pending(self, partitions: list[tuple]) -> None:
        (self.spark.createDataFrame(partitions, PENDING).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(os.path.join(self.aside, "pending")))


def _items(sips: DataFrame, lumpsums: DataFrame, config: RunConfig) -> DataFrame:
    """The items behind stored messages, with their client codes."""
    sips = sips.withColumnsRenamed({"sip_file": "txn_file", "sip_row": "txn_row"})
    lumpsums = lumpsums.withColumn("investment_amt", F.col("investment_amt").cast("string"))
    return D.sip_items(sips, ("ucc",)).unionByName(D.lumpsum_items(lumpsums, config, ("ucc",)))


def _without(messages: DataFrame, items: DataFrame, own: Column, accounts: DataFrame, config: RunConfig) -> DataFrame:
    """``messages`` with those that hold a client's ``own`` items replaced by messages of the
    recipient's other items, if any."""
    touched = items.where(own).select(*[F.col(c).alias("t_" + c) for c in RECIPIENT]).distinct()
    same = F.lit(True)
    for column in RECIPIENT:
        same = same & F.col(column).eqNullSafe(F.col("t_" + column))
    rest = items.where(~own).join(touched, same, "left_semi")
    rebuilt = R.build_envelope(D.group_digests(rest, template=config.template, by_family=True), accounts)
    family = F.when(F.col("kind") == "lumpsum", "lumpsum").otherwise("sip")
    kept = messages.withColumns({"family": family, "email": F.col("to_address")}).join(touched, same, "left_anti")
    return kept.select(*R.OUTBOX_COLUMNS).unionByName(rebuilt.select(*R.OUTBOX_COLUMNS))


def erase_client(spark: SparkSession, root: str, store: str, account: str, ucc: str, **settings) -> DataFrame:
    """Erase a client from the runs kept in ``store`` and return the outbox as it is then.
    ``settings`` are those of the :class:`RunConfig` that the runs had."""
    runs = RunStore(prepare(spark), store)
    runs.erase(account, ucc, Tables(spark, root).accounts, RunConfig(**settings))
    return runs.read("outbox")


def client_erasure(spark: SparkSession, root: str, account: str | None = None, ucc: str | None = None,
                   first_as_of: datetime = C.EXAMPLE_FIRST_AS_OF, last_as_of: datetime = C.EXAMPLE_LAST_AS_OF
                   ) -> DataFrame:
    """Store the weekly runs of a date range in a new folder, erase a client from them and
    return the outbox. Shows what :func:`erase_client` would leave of stored runs. Without a
    client, the one with most purchases in the runs is taken."""
    store = fresh_dir(prepare(spark), "runs")
    store_runs(Tables(spark, root), store, Schedule(first_as_of, last_as_of), RunConfig(as_of=first_as_of))
    if ucc is None:
        counts = RunStore(spark, store).read("lumpsum_snapshot").groupBy("account", "ucc").count()
        busiest = counts.orderBy(F.desc("count"), "account", "ucc").first()
        account, ucc = (busiest.account, busiest.ucc) if busiest else ("", "")
    return erase_client(spark, root, store, account, ucc, as_of=first_as_of)
