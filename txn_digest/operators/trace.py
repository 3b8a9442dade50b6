"""What became of every transaction: confirmed by which run, or kept back by what."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RunConfig, Schedule
from ..functions.text import is_good_email, parse_amount_text, parse_date_day, parse_date_text, ts_lit
from ..session import stored
from .notices import LISTING
from .transactions import day_window_slots, time_window_slots

# What can happen to a listing of a transaction, from the first hurdle to the last.
OUTCOMES = ("other_type", "bad_date", "bad_amount", "below_minimum", "unknown_client", "unnamed_client",
            "outside_runs", "late", "undeliverable", "confirmed")
_AT = {name: i for i, name in enumerate(OUTCOMES)}


def client_reach(clients: DataFrame) -> DataFrame:
    """Whether the master names a client, and whether any of its named rows has a good address."""
    named = F.col("investor").isNotNull()
    return (clients.where(F.col("ucc").isNotNull()).groupBy("account", "ucc")
            .agg(F.max(named).alias("named"), F.max(named & is_good_email("email")).alias("reachable")))


def confirmation_trace(clients: DataFrame, sips: DataFrame, lumpsums: DataFrame, schedule: Schedule,
                       config: RunConfig = RunConfig()) -> DataFrame:
    """``(source, txn_id, account, outcome, run_date)`` for each registration and order.

    A run sees what was exported by its time. Each listing meets the hurdles of
    :data:`OUTCOMES` in order; the transaction takes the outcome of the listing that came
    furthest, the account of its earliest listing, and the date of the first run with a
    deliverable message about it.

    Listings are first reduced to one row for each transaction and client, so exports that
    repeat years of transactions do not reach the join. The clients are written out before
    it, which lets Spark split a client with very many transactions.
    """
    day, value = parse_date_day("txn_date"), parse_amount_text("investment_amt")
    submitted = parse_date_text("submission_date")
    wanted = F.coalesce(F.col("txn_type").isin(list(config.purchase_types)), F.lit(False))
    s = sips.select(F.lit("sip").alias("source"), F.col("sip_reg_no").alias("txn_id"), "account", "ucc", *LISTING,
                    F.when(submitted.isNull(), _AT["bad_date"]).alias("fault"),
                    time_window_slots(submitted, schedule, config.days).alias("runs"))
    t = lumpsums.select(F.lit("lumpsum").alias("source"), F.col("order_no").alias("txn_id"), "account", "ucc", *LISTING,
                        F.when(~wanted, _AT["other_type"]).when(day.isNull(), _AT["bad_date"])
                        .when(value.isNull(), _AT["bad_amount"])
                        .when(value < F.lit(config.minimum).cast("decimal(18,2)"), _AT["below_minimum"]).alias("fault"),
                        day_window_slots(day, schedule, config.days).alias("runs"))
    run_time = lambda k: ts_lit(schedule.first_as_of) + F.make_dt_interval(days=(k * schedule.every_days).cast("int"))
    seen = F.filter("runs", lambda k: run_time(k) >= F.col("exported_at"))
    timing = (F.when(F.size("runs") == 0, _AT["outside_runs"]).when(F.size(seen) == 0, _AT["late"])
              .otherwise(_AT["confirmed"]))
    sound = F.col("fault").isNull()
    listed = s.unionByName(t).groupBy("source", "txn_id", "account", "ucc").agg(
        F.max("fault").alias("fault"), F.max(F.when(sound, timing)).alias("timing"),
        F.min(F.when(sound, F.get(seen, F.lit(0)))).alias("run"), F.min(F.struct(*LISTING)).alias("first"))

    reached = (F.when(F.col("timing").isNull(), None).when(F.col("named").isNull(), _AT["unknown_client"])
               .when(~F.col("named"), _AT["unnamed_client"])
               .when((F.col("timing") == _AT["confirmed"]) & ~F.col("reachable"), _AT["undeliverable"])
               .otherwise(F.col("timing")))
    traced = (listed.join(stored(client_reach(clients), "client-reach"), ["account", "ucc"], "left")
              .withColumn("reached", reached)
              .groupBy("source", "txn_id").agg(
                  F.max(F.greatest("fault", "reached")).alias("at"),
                  F.min(F.when(F.col("reached") == _AT["confirmed"], F.col("run"))).alias("run"),
                  F.min(F.struct("first", "account")).alias("earliest")))
    run_date = F.date_add(F.lit(schedule.first_as_of.date()), (F.col("run") * schedule.every_days).cast("int"))
    return traced.select("source", "txn_id", "earliest.account",
                         F.element_at(F.array(*map(F.lit, OUTCOMES)), F.col("at") + 1).alias("outcome"),
                         run_date.alias("run_date"))
