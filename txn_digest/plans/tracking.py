"""Jobs over successive exports and purchases, and the hand-over of messages to a mailer."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..config import RunConfig, Schedule
from ..functions.text import parse_date_day, ts_lit
from ..operators import tracking as K
from ..operators.digests import run_digest_table
from ..operators.ledger import order_ledger
from ..operators.trace import confirmation_trace as trace
from ..session import fresh_dir, prepare
from ..sources.daily import TABLES, DailyLog
from ..sources.tables import Tables
from . import runs as R

HANDED_OVER = ("handed_over_at timestamp, change string, account string, run_date date, message_id string, kind string, "
               "investor string, from_address string, to_address string, subject string, content_type string, "
               "body string, n_items bigint, state string")


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(prepare(spark), root)


def split_purchases(spark: SparkSession, root: str, minimum=Decimal(10000), gap: int = 3) -> DataFrame:
    """Clients' purchases within a few days that reach the minimum only together."""
    return K.split_purchases(order_ledger(_tables(spark, root).lumpsum_txns), minimum, gap)


def dropped_registrations(spark: SparkSession, root: str) -> DataFrame:
    """SIP registrations that an account's next export no longer lists."""
    return K.dropped_registrations(_tables(spark, root).sip_registrations)


def confirmation_trace(spark: SparkSession, root: str, first_as_of: datetime = C.EXAMPLE_FIRST_AS_OF,
                       last_as_of: datetime = C.EXAMPLE_LAST_AS_OF, **settings) -> DataFrame:
    """For every transaction the weekly run that confirmed it, or what kept it from being
    confirmed. ``settings`` are those of :class:`RunConfig`."""
    t = _tables(spark, root)
    return trace(t.client_master, t.sip_registrations, t.lumpsum_txns, Schedule(first_as_of, last_as_of),
                 RunConfig(as_of=last_as_of, **settings))


def client_code_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Master codes that one typing error turns into an unknown transaction code."""
    t = _tables(spark, root)
    codes = t.sip_registrations.select("account", "ucc").unionAll(t.lumpsum_txns.select("account", "ucc"))
    return K.client_code_suggestions(t.client_master, codes)


def recipients_by_period(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Estimate how many people each account dealt with in any week, month, quarter and year.

    The summaries by day are kept at ``out``. Only transaction files that landed since the
    last call are read; their people are merged with those of the same days.
    """
    t = _tables(spark, root)
    log = DailyLog(spark, out or fresh_dir(spark, "people"), "account string, people binary")
    for table, (_, _, time, *_) in TABLES.items():
        rows, files = log.new_rows(root, table)
        if files:
            log.add(K.people_by_day(t.client_master, rows.select("account", "ucc", parse_date_day(time).alias("day"))), files)
    return K.recipients_by_period(log.read())


def hand_over(clients: DataFrame, sips: DataFrame, lumpsums: DataFrame, accounts: DataFrame, out: str, at: datetime,
              config: RunConfig) -> None:
    """Add to the log at ``out`` the run's deliverable messages that are new or changed since
    the hand-overs before ``at``, as far as transactions were exported by then.

    A finished hand-over is recorded and never made again; one cut short is written anew.
    """
    spark = accounts.sparkSession
    rows, journal = os.path.join(out, "messages"), os.path.join(out, "finished")
    key = "run_date date, as_of timestamp, handed_over_at timestamp"
    if (config.as_of, at) in {(r.as_of, r.handed_over_at) for r in _read(spark, journal, key).collect()}:
        return
    seen = F.col("exported_at") <= ts_lit(at)
    digests = run_digest_table(clients, sips.where(seen), lumpsums.where(seen), Schedule.single(config.as_of), config)
    messages = R.build_envelope(digests.where("deliverable"), accounts, keep=("items",)).withColumn(
        "state", F.sha2(F.to_json("items"), 256))
    before = (_read(spark, rows, HANDED_OVER).where((F.col("run_date") == F.lit(config.run_date)) & (F.col("handed_over_at") < ts_lit(at)))
              .groupBy("message_id").agg(F.max_by("state", "handed_over_at").alias("last")))
    change = F.when(F.col("last").isNull(), "new").when(F.col("last") != F.col("state"), "changed")
    given = messages.join(before, "message_id", "left").withColumns({"change": change, "handed_over_at": ts_lit(at)}).where("change is not null")
    R.write_partitioned(given.select(*[c.split()[0] for c in HANDED_OVER.split(", ")]), rows, ("run_date", "handed_over_at"))
    (spark.createDataFrame([(config.run_date, config.as_of, at)], key).coalesce(1).write.mode("append").parquet(journal))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def outbox_handover(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF,
                    handovers: list[datetime] | None = None, out: str | None = None) -> DataFrame:
    """Hand a run's messages to the mailer at each of ``handovers`` (the run's time and one
    and two weeks later, by default), each message once unless it changed."""
    t, out = _tables(spark, root), out or fresh_dir(spark, "handover")
    for at in handovers or [as_of + timedelta(days=d) for d in (0, 7, 14)]:
        hand_over(t.client_master, t.sip_registrations, t.lumpsum_txns, t.accounts, out, at, RunConfig(as_of=as_of))
    given = _read(spark, os.path.join(out, "messages"), HANDED_OVER).where(F.col("run_date") == F.lit(as_of.date()))
    return given.drop("state")
