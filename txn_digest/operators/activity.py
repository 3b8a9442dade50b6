"""Activity reports over registrations and orders.

All of these pre-aggregate per key before any shuffle (counts and sums are
combined map-side), and none sorts a whole account in one task: calendars
are produced by exploding per-row sequences, and rolling counts by spreading
each day's count over the seven days it contributes to.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CLOSED_SIP_STATUSES, LIVE_SIP_STATUSES, PURCHASE_TYPES
from ..functions.text import parse_amount_text, parse_date_day, parse_date_text, scheme_key, week_start
from .ranking import top_k_within

MONEY_TOTAL = "decimal(38,2)"


def purchases(orders: DataFrame) -> DataFrame:
    """Ledger orders that are purchases with a valid day and a positive amount."""
    return (orders.where(F.col("txn_type").isin(list(PURCHASE_TYPES)))
            .withColumn("txn_day", parse_date_day("txn_date"))
            .withColumn("amount", parse_amount_text("investment_amt"))
            .where(F.col("txn_day").isNotNull() & (F.col("amount") > 0)))


def lumpsum_inflow_by_scheme(orders: DataFrame) -> DataFrame:
    """Purchase count and inflow per account, scheme spelling key and month."""
    p = purchases(orders).withColumn("scheme_key", scheme_key("scheme")).withColumn(
        "month", F.trunc("txn_day", "month"))
    return p.groupBy("account", "scheme_key", "month").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("amount").cast(MONEY_TOTAL).alias("inflow"))


def top_schemes_by_inflow(orders: DataFrame, k: int = 10) -> DataFrame:
    """Each account's ``k`` schemes with the largest purchase inflow."""
    totals = (lumpsum_inflow_by_scheme(orders).groupBy("account", "scheme_key")
              .agg(F.sum("inflow").cast(MONEY_TOTAL).alias("inflow")))
    return top_k_within(totals, ["account"], [F.col("inflow").desc(), F.col("scheme_key").asc()],
                        k, "scheme_rank").select("account", "scheme_rank", "scheme_key", "inflow")


def weekly_sip_registrations(registry: DataFrame) -> DataFrame:
    """New registrations, closed ones and instalment value per account and week."""
    r = (registry.withColumn("day", parse_date_day("submission_date"))
         .where(F.col("day").isNotNull())
         .withColumn("week_start", week_start("day"))
         .withColumn("amount", parse_amount_text("installment_amt")))
    return r.groupBy("account", "week_start").agg(
        F.count(F.lit(1)).alias("n_registrations"),
        F.count(F.when(F.col("sip_status").isin(list(CLOSED_SIP_STATUSES)), 1))
        .alias("n_cancelled"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TOTAL).alias("installment_total"))


def rolling_7day_counts(registry: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Per account and day in ``[first_day, last_day]``, registrations submitted
    in the seven days ending that day (zero included)."""
    r = (registry.withColumn("day", parse_date_day("submission_date"))
         .where(F.col("day").isNotNull()))
    daily = r.groupBy("account", "day").agg(F.count(F.lit(1)).alias("n"))
    spread = (daily.withColumn("d", F.explode(F.sequence(F.col("day"), F.date_add("day", 6))))
              .where(F.col("d").between(F.lit(first_day), F.lit(last_day)))
              .groupBy("account", "d").agg(F.sum("n").alias("n_7d")))
    calendar = (daily.select("account").distinct()
                .withColumn("d", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))))
    return (calendar.join(spread, ["account", "d"], "left")
            .select("account", F.col("d").alias("day"),
                    F.coalesce("n_7d", F.lit(0)).cast("long").alias("n_7d")))


def late_sip_registrations(sips: DataFrame, days: int = 7) -> DataFrame:
    """Registrations first exported more than ``days`` after submission, per account and week.

    Each registration counts once, on its earliest listing among rows with a
    valid submission date.
    """
    rows = sips.withColumn("s", parse_date_text("submission_date")).where(F.col("s").isNotNull())
    first = F.struct("exported_at", "source_file", "row_no", "account", "s")
    regs = rows.groupBy("sip_reg_no").agg(F.min(first).alias("f")).select(
        F.col("f.account").alias("account"), F.col("f.s").alias("s"),
        F.col("f.exported_at").alias("e"))
    late = F.col("e") > F.col("s") + F.make_dt_interval(F.lit(days))
    return (regs.withColumn("week_start", week_start(F.to_date("s")))
            .groupBy("account", "week_start")
            .agg(F.count(F.lit(1)).alias("n_registrations"),
                 F.count(F.when(late, 1)).alias("n_late"))
            .withColumn("late_share", (F.col("n_late") / F.col("n_registrations")).cast("double")))


def client_activity_summary(clients: DataFrame, sips: DataFrame, orders: DataFrame) -> DataFrame:
    """Per master client: distinct SIP registrations, purchases, their total and last activity."""
    keys = clients.where(F.col("ucc").isNotNull()).select("account", "ucc").distinct()
    sip = (sips.where(F.col("ucc").isNotNull())
           .withColumn("day", parse_date_day("submission_date"))
           .groupBy("account", "ucc")
           .agg(F.count_distinct("sip_reg_no").alias("n_sips"), F.max("day").alias("sip_day")))
    buy = (purchases(orders).where(F.col("ucc").isNotNull()).groupBy("account", "ucc")
           .agg(F.count(F.lit(1)).alias("n_purchases"),
                F.sum("amount").cast(MONEY_TOTAL).alias("purchase_total"),
                F.max("txn_day").alias("buy_day")))
    out = keys.join(sip, ["account", "ucc"], "left").join(buy, ["account", "ucc"], "left")
    return out.select(
        "account", "ucc",
        F.coalesce("n_sips", F.lit(0)).cast("long").alias("n_sips"),
        F.coalesce("n_purchases", F.lit(0)).cast("long").alias("n_purchases"),
        F.coalesce("purchase_total", F.lit(0)).cast(MONEY_TOTAL).alias("purchase_total"),
        F.greatest("sip_day", "buy_day").alias("last_active"))


def sip_installment_calendar(registry: DataFrame, horizon: date) -> DataFrame:
    """Due dates of every live SIP's instalments up to ``horizon``.

    Instalment k falls k days (Daily), 7k days (Weekly), k months (Monthly)
    or 3k months (Quarterly) after the start; month steps keep the start's day,
    clamped to the month's last day.
    """
    start = parse_date_day("start_date")
    live = (registry.where(F.col("sip_status").isin(list(LIVE_SIP_STATUSES))
                           & F.col("frequency").isNotNull())
            .withColumn("start", start).where(F.col("start").isNotNull()
                                              & (F.col("start") <= F.lit(horizon))))
    days_left = F.datediff(F.lit(horizon), F.col("start"))
    months_left = F.floor(F.months_between(F.lit(horizon), F.col("start"))).cast("int")
    last_k = (F.when(F.col("frequency") == "Daily", days_left)
              .when(F.col("frequency") == "Weekly", F.floor(days_left / 7).cast("int"))
              .when(F.col("frequency") == "Monthly", months_left + 1)
              .when(F.col("frequency") == "Quarterly", F.floor((months_left + 1) / 3).cast("int")
                    + 1))
    k = F.col("k")
    due = (F.when(F.col("frequency") == "Daily", F.date_add("start", k))
           .when(F.col("frequency") == "Weekly", F.date_add("start", k * 7))
           .when(F.col("frequency") == "Monthly", F.add_months("start", k))
           .when(F.col("frequency") == "Quarterly", F.add_months("start", k * 3)))
    return (live.where(last_k.isNotNull())
            .withColumn("k", F.explode(F.sequence(F.lit(0), last_k)))
            .withColumn("due_date", due)
            .where(F.col("due_date") <= F.lit(horizon))
            .select("sip_reg_no", (k + 1).cast("long").alias("installment_no"), "account",
                    "due_date", parse_amount_text("installment_amt").alias("amount")))


def sip_book_by_month(sips: DataFrame) -> DataFrame:
    """Each account's live SIPs month by month: how many it opened with, gained, lost
    and closed with, and their instalment value at the end.

    Only a registration's last listing of a month tells its state when the next one
    begins. Comparing it with the one before gives what changed in which account's
    book, and running totals over an account's months give the rest.
    """
    state = F.struct("exported_at", "source_file", "row_no", "account",
                     F.col("sip_status").isin(list(LIVE_SIP_STATUSES)).alias("live"),
                     F.coalesce(parse_amount_text("installment_amt"), F.lit(0)).alias("amount"))
    month = F.trunc("exported_at", "month")
    states = sips.groupBy("sip_reg_no", month.alias("month")).agg(F.max(state).alias("now"))
    states = states.withColumn("then", F.lag("now").over(
        Window.partitionBy("sip_reg_no").orderBy("month")))
    held = F.coalesce(F.col("then.live"), F.lit(False))
    moved = ~(held & F.col("now.live") & (F.col("then.account") == F.col("now.account")))
    count = lambda c: c.cast("long")
    changes = states.select("month", F.explode(F.array(
        F.struct(F.col("now.account").alias("account"), count(F.col("now.live") & moved).alias("gained"),
                 F.lit(0).cast("long").alias("lost"),
                 F.when(F.col("now.live"), F.col("now.amount")).otherwise(0).alias("value")),
        F.struct(F.coalesce("then.account", "now.account").alias("account"), F.lit(0).cast("long").alias("gained"),
                 count(held & moved).alias("lost"),
                 F.when(held, -F.col("then.amount")).otherwise(0).alias("value")))).alias("c"))
    changes = changes.groupBy("c.account", "month").agg(*[F.sum(f"c.{c}").alias(c) for c in ("gained", "lost", "value")])

    # One row per account and month: they do not grow with the registrations.
    months = sips.groupBy("account").agg(F.min(month).alias("first"), F.max(month).alias("last"))
    last = months.agg(F.max("last")).first()[0]
    calendar = months.select("account", F.explode(
        F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("account").orderBy("month")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    gained, lost = (F.coalesce(c, F.lit(0)) for c in ("gained", "lost"))
    book = calendar.join(changes, ["account", "month"], "left").withColumn("n_closing", total("gained") - total("lost"))
    return book.select("account", "month", (F.col("n_closing") - gained + lost).alias("n_opening"), gained.alias("n_gained"),
                       lost.alias("n_lost"), "n_closing", total("value").cast(MONEY_TOTAL).alias("closing_value"))
