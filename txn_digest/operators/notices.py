"""Messages about transactions that the weekly confirmations do not cover: late ones,
instalments that fall due, and registrations that were reversed.

Each function finds the transactions in one pass over their listings.
:func:`recipient_messages` then gathers them by recipient.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CLOSED_SIP_STATUSES, LIVE_SIP_STATUSES, RunConfig, Schedule
from ..functions.render import MessageTemplate, render_template
from ..functions.text import (format_amount, is_good_email, parse_amount_text, parse_date_day, parse_date_text,
                              scheme_key, ts_lit)
from .transactions import day_window_slots, time_window_slots

LISTING = ("exported_at", "source_file", "row_no")


def recipients(clients: DataFrame) -> DataFrame:
    """The distinct names and addresses of each client; clients without a code or a name
    have none, and a null address is a value of its own."""
    return (clients.where(F.col("ucc").isNotNull() & F.col("investor").isNotNull())
            .select("account", "ucc", "investor", "email").distinct())


def recipient_messages(txns: DataFrame, clients: DataFrame, order: tuple[str, ...], fields: tuple[str, ...],
                       run_date: date, template: MessageTemplate, line: str) -> DataFrame:
    """One message for each kind and recipient of ``txns(account, ucc, kind, ...)``.

    ``items`` lists ``fields``, sorted by ``order`` and numbered from 1; each transaction is
    listed once, however often exports repeat the client. ``line`` is an item's HTML.
    """
    entry = F.struct(*order, *[f for f in fields if f not in order])
    grouped = (txns.join(recipients(clients), ["account", "ucc"])
               .groupBy("account", "kind", "investor", F.col("email").alias("to_address"))
               .agg(F.sort_array(F.collect_set(entry)).alias("entries")))
    return message_rows(grouped, fields, run_date, template, line)


def message_rows(grouped: DataFrame, fields: tuple[str, ...], run_date: date, template: MessageTemplate, line: str,
                 show: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Messages of ``grouped(account, kind, investor, to_address, entries)``, whose entries are
    in order. ``show`` says how the body writes a field, where that is not as it is."""
    items = F.transform("entries", lambda e, i: F.struct(
        (i + 1).cast("long").alias("item_no"), *[e[f].alias(f) for f in fields]))
    as_is = lambda c: c
    lines = F.array_join(F.transform("items", lambda x: render_template(
        line, {f: (show or {}).get(f, as_is)(x[f]) for f in ("item_no", *fields)})), "")
    body = render_template(template.wrap(), {"investor": F.col("investor"), "items": lines}, raw=frozenset({"items"}))
    return grouped.withColumn("items", items).select(
        "account", F.lit(run_date).alias("run_date"), "kind", "investor", "to_address",
        F.size("items").cast("long").alias("n_items"), "items", body.alias("body"),
        is_good_email("to_address").alias("deliverable"))


def scheme_totals(orders: DataFrame, clients: DataFrame, first: date, last: date) -> DataFrame:
    """What each recipient traded on the days ``first`` to ``last``, by scheme and type, from
    ``orders`` with one row an order; orders without a type, day or valid amount are left out.

    ``entries`` holds ``(scheme_key, txn_type, n_orders, total)``, sorted. Orders are added
    up by client before the join, so it carries a few sums for each client.
    """
    by_scheme = ["scheme_key", "txn_type"]
    own = (orders.where(F.col("txn_type").isNotNull() & parse_date_day("txn_date").between(F.lit(first), F.lit(last)))
           .select("account", "ucc", scheme_key("scheme").alias("scheme_key"), "txn_type",
                   parse_amount_text("investment_amt").alias("amount")).where("amount is not null")
           .groupBy("account", "ucc", *by_scheme).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    person = ["account", "investor", F.col("email").alias("to_address")]
    return (own.join(recipients(clients), ["account", "ucc"])
            .groupBy(*person, *by_scheme)
            .agg(F.sum("n").alias("n_orders"), F.sum("amount").cast("decimal(38,2)").alias("total"))
            .groupBy("account", "investor", "to_address")
            .agg(F.sort_array(F.collect_list(F.struct(*by_scheme, "n_orders", "total"))).alias("entries"))
            .withColumn("kind", F.lit("statement")))


def missed_transactions(clients: DataFrame, sips: DataFrame, lumpsums: DataFrame, schedule: Schedule,
                        config: RunConfig = RunConfig()) -> DataFrame:
    """Transactions that no run of ``schedule`` confirmed because each run whose window holds
    them came before their export: ``(account, ucc, kind, txn_id, scheme, amount)``.

    Runs are not replayed. The last run whose window holds a row saw it exactly if it was
    exported by then. A transaction of which any listing was seen is confirmed; the others
    are taken from their earliest listing.
    """
    s = sips.select(F.lit("sip_late").alias("kind"), F.col("sip_reg_no").alias("txn_id"), "account", "ucc", "scheme",
                    F.col("installment_amt").alias("amount"), *LISTING,
                    time_window_slots(parse_date_text("submission_date"), schedule, config.days).alias("runs"))
    value = parse_amount_text("investment_amt")
    t = (lumpsums.where(F.col("txn_type").isin(list(config.purchase_types))
                        & (value >= F.lit(config.minimum).cast("decimal(18,2)")))
         .select(F.lit("lumpsum_late").alias("kind"), F.col("order_no").alias("txn_id"), "account", "ucc", "scheme",
                 format_amount(value).alias("amount"), *LISTING,
                 day_window_slots(parse_date_day("txn_date"), schedule, config.days).alias("runs")))
    last_run = ts_lit(schedule.first_as_of) + F.make_dt_interval(
        days=(F.element_at("runs", -1) * schedule.every_days).cast("int"))
    rows = (s.unionByName(t).where((F.size("runs") > 0) & (F.col("exported_at") <= ts_lit(schedule.last_as_of)))
            .join(recipients(clients).select("account", "ucc").distinct(), ["account", "ucc"], "left_semi"))
    return (rows.groupBy("kind", "txn_id").agg(
        F.max(F.col("exported_at") <= last_run).alias("seen"),
        F.min(F.struct(*LISTING, "account", "ucc", "scheme", "amount")).alias("first"))
        .where(~F.col("seen")).select("kind", "txn_id", "first.account", "first.ucc", "first.scheme", "first.amount"))


def reversed_registrations(sips: DataFrame, as_of: datetime, since: datetime) -> DataFrame:
    """Registrations that were listed as going ahead and whose last listing by ``as_of`` says
    that they were rejected or cancelled, unless that held by ``since`` already."""
    closed = F.col("sip_status").isin(list(CLOSED_SIP_STATUSES))
    listing = F.struct(*LISTING, "account", "ucc", "scheme", "sip_status", closed.alias("closed"))
    before = F.col("exported_at") <= ts_lit(since)
    # If the last listing is closed, every open one is an earlier one.
    regs = sips.where(F.col("exported_at") <= ts_lit(as_of)).groupBy("sip_reg_no").agg(
        F.max(listing).alias("now"), F.max(~closed).alias("was_open"),
        F.max(F.when(before, listing)).alias("then"), F.max(before & ~closed).alias("was_open_then"))
    was_reversed = F.coalesce(F.col("then.closed") & F.col("was_open_then"), F.lit(False))
    return regs.where(F.col("now.closed") & F.col("was_open") & ~was_reversed).select(
        "sip_reg_no", "now.account", "now.ucc", "now.scheme", "now.sip_status", F.lit("sip_reversal").alias("kind"))


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def due_instalments(registry: DataFrame, after: date, days: int = 7) -> DataFrame:
    """Instalments of live SIPs due in the ``days`` days following ``after``.

    The numbers of the instalments near the window are worked out from the start date, so
    a SIP costs the same however long it has been running.
    """
    first, last = F.lit(after + timedelta(days=1)), F.lit(after + timedelta(days=days))
    start, every = F.col("start"), F.col("frequency")
    live = (registry.where(F.col("sip_status").isin(list(LIVE_SIP_STATUSES)))
            .withColumn("start", parse_date_day("start_date")).where(start <= last))
    step = F.when(every == "Daily", 1).when(every == "Weekly", 7).when(every == "Monthly", 1).when(every == "Quarterly", 3)
    by_day = every.isin("Daily", "Weekly")
    since = lambda day: F.when(by_day, F.datediff(day, start)).otherwise(_months(day) - _months(start))
    low = F.greatest(F.ceil(since(first) / F.col("step")), F.lit(0)).cast("int")
    high = F.floor(since(last) / F.col("step")).cast("int")
    distance = F.col("k") * F.col("step")
    due = F.when(by_day, F.date_add(start, distance)).otherwise(F.add_months(start, distance))
    return (live.withColumn("step", step).where("step is not null").withColumns({"low": low, "high": high})
            .where("low <= high").withColumn("k", F.explode(F.sequence("low", "high")))
            .withColumn("due_date", due).where(F.col("due_date").between(first, last))
            .select("account", "ucc", F.lit("sip_reminder").alias("kind"), "sip_reg_no", "scheme", "due_date",
                    F.col("installment_amt").alias("amount")))
