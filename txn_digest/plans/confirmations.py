"""Job entry points: each takes a session and the folder holding the landed
tables (``<root>/<table>.parquet``) and returns a DataFrame.

Parameters default to an example run; schedulers pass their own. Jobs that
write tables put them in a fresh folder under the session's shared
checkpoint folder unless given ``out``.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..config import RunConfig, Schedule
from ..operators import digests as D
from ..operators import transactions as X
from . import runs as R
from ..session import fresh_dir, prepare
from ..sources.daily import TransactionLog
from ..sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(prepare(spark), root)


# --- confirmation digests -------------------------------------------------

def sip_confirmation_digests(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF
                             ) -> DataFrame:
    """One SIP digest per (account, investor, email) for SIPs submitted in the
    seven days up to ``as_of``."""
    t = _tables(spark, root)
    return D.sip_digests(t.client_master, t.sip_registrations, Schedule.single(as_of),
                         RunConfig(as_of=as_of))


def sip_confirmation_digests_compat(spark: SparkSession, root: str,
                                    as_of: datetime = C.EXAMPLE_AS_OF) -> DataFrame:
    """SIP digests grouped by (account, investor) and sent to the last item's
    address, with blank client codes matching each other."""
    t = _tables(spark, root)
    return D.sip_digests(t.client_master, t.sip_registrations, Schedule.single(as_of),
                         RunConfig(as_of=as_of, compat=True), compat=True)


def lumpsum_confirmation_digests(spark: SparkSession, root: str,
                                 as_of: datetime = C.EXAMPLE_AS_OF, minimum=10000) -> DataFrame:
    """One lump-sum digest per recipient for purchases of at least ``minimum``
    traded in the week up to the run day."""
    t = _tables(spark, root)
    return D.lumpsum_digests(t.client_master, t.lumpsum_txns, Schedule.single(as_of),
                             RunConfig(as_of=as_of, minimum=Decimal(minimum)))


def lumpsum_confirmation_digests_compat(spark: SparkSession, root: str,
                                        as_of: datetime = C.EXAMPLE_AS_OF) -> DataFrame:
    """Lump-sum digests in compatibility mode: blank text filled, first-row zero guard,
    grouping by name with the last address."""
    t = _tables(spark, root)
    return D.lumpsum_digests(t.client_master, t.lumpsum_txns, Schedule.single(as_of),
                             RunConfig(as_of=as_of, compat=True), compat=True)


def digest_items(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF) -> DataFrame:
    """The run's SIP and lump-sum items in one shape, before grouping."""
    t = _tables(spark, root)
    cfg = RunConfig(as_of=as_of)
    sched = Schedule.single(as_of)
    sip = D.sip_items(D.sip_pairs(t.client_master, t.sip_registrations, sched, cfg.days))
    lump = D.lumpsum_items(D.lumpsum_pairs(t.client_master, t.lumpsum_txns, sched, cfg), cfg)
    return sip.unionByName(lump).drop("run_date")


def weekly_outbox_run(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF,
                      out: str | None = None, log: str | None = None, **settings) -> DataFrame:
    """One scheduled run for every account, written to the outbox table.
    ``settings`` are those of :class:`RunConfig`. With ``log``, the folder that
    ``transactions_by_day`` keeps, only the transactions of the run's days are read."""
    t = _tables(spark, root)
    out, config = out or fresh_dir(spark, "outbox"), RunConfig(as_of=as_of, **settings)
    sips, lumpsums = run_transactions(spark, t, Schedule.single(as_of), config, log)
    return R.weekly_outbox_run(t.client_master, sips, lumpsums, t.accounts, out, config)


def run_transactions(spark: SparkSession, tables: Tables, schedule: Schedule, config: RunConfig,
                     log: str | None) -> tuple[DataFrame, DataFrame]:
    """The SIP and lump-sum rows for a schedule's runs: the landed tables, or the days of
    all windows from a log. Compatibility mode parses the exported texts itself."""
    if log is None:
        return tables.sip_registrations, tables.lumpsum_txns
    if config.compat:
        raise ValueError("runs in compatibility mode read the landed tables")
    dates = schedule.run_dates()
    return TransactionLog(spark, log).run_tables(dates[0] - timedelta(days=config.days), dates[-1])


def outbox_backfill_weekly(spark: SparkSession, root: str,
                           first_as_of: datetime = C.EXAMPLE_FIRST_AS_OF,
                           last_as_of: datetime = C.EXAMPLE_LAST_AS_OF,
                           out: str | None = None, stop_after=None, log: str | None = None,
                           **settings) -> DataFrame:
    """Weekly runs over a date range, resumable after a stop. ``settings`` are those
    of :class:`RunConfig`, ``log`` is as for :func:`weekly_outbox_run`."""
    t = _tables(spark, root)
    out, config = out or fresh_dir(spark, "outbox"), RunConfig(as_of=first_as_of, **settings)
    schedule = Schedule(first_as_of, last_as_of)
    sips, lumpsums = run_transactions(spark, t, schedule, config, log)
    return R.backfill(t.client_master, sips, lumpsums, t.accounts, out, schedule, config, stop_after=stop_after)


def _messages(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    """The run's messages with their ids and numbers of items, but without their text."""
    t = _tables(spark, root)
    counts = D.run_digest_counts(t.client_master, t.sip_registrations, t.lumpsum_txns,
                                 Schedule.single(as_of), RunConfig(as_of=as_of))
    return counts.withColumn("message_id", R.digest_id())


def _sip_items(spark: SparkSession, root: str, as_of: datetime, extra=()) -> DataFrame:
    t = _tables(spark, root)
    return D.sip_items(D.sip_pairs(t.client_master, t.sip_registrations,
                                   Schedule.single(as_of), RunConfig(as_of=as_of).days), extra)


def _lumpsum_items(spark: SparkSession, root: str, schedule: Schedule, extra=()) -> DataFrame:
    t = _tables(spark, root)
    cfg = RunConfig(as_of=schedule.first_as_of)
    return D.lumpsum_items(D.lumpsum_pairs(t.client_master, t.lumpsum_txns, schedule, cfg),
                           cfg, extra)


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> list:
    return [left[c].eqNullSafe(right[c]) for c in cols]


def investor_sip_counts(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF
                        ) -> DataFrame:
    """Each recipient's SIP item count in the run, marked single or multi."""
    counts = D.count_by_investor(_sip_items(spark, root, as_of)).drop("run_date")
    return D.split_by_frequency(counts)


def lumpsum_investor_list(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF
                          ) -> DataFrame:
    """Every recipient with at least one qualifying lump sum, with the item count."""
    return D.count_by_investor(_lumpsum_items(spark, root, Schedule.single(as_of))).drop(
        "run_date")


def investor_frequency_rank(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF
                            ) -> DataFrame:
    """Each account's SIP recipients ranked by item count, most first."""
    return D.rank_by_frequency(investor_sip_counts(spark, root, as_of).drop("segment"))


def sip_rows_by_segment(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF
                        ) -> DataFrame:
    """The run's SIP items split into single-SIP and multi-SIP recipients.

    Group sizes are aggregated (partially, before the shuffle) and joined
    back, rather than counted by a window, so a recipient with very many
    items does not pin all of them into one task.
    """
    items = _sip_items(spark, root, as_of).drop("run_date", "family")
    keys = ["account", "investor", "email"]
    sizes = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).alias("g")
    i = items.alias("i")
    joined = i.join(sizes, _null_safe_on(i, sizes, keys), "inner")
    return joined.select(*[F.col(f"i.{c}") for c in items.columns],
                         F.when(F.col("g.n") == 1, "single").otherwise("multi").alias("segment"))


def dual_kind_investors(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF
                        ) -> DataFrame:
    """Recipients who get both a SIP and a lump-sum confirmation in the run.

    One aggregation over the run's messages per recipient (NULL name or
    address being a value of its own) replaces a join of two sets of them.
    """
    is_lump = F.col("kind") == "lumpsum"
    return (_messages(spark, root, as_of).groupBy("account", "investor", "to_address")
            .agg(F.max(F.when(~is_lump, F.col("n_items"))).alias("sip_items"),
                 F.max(F.when(is_lump, F.col("n_items"))).alias("lumpsum_items"))
            .where(F.col("sip_items").isNotNull() & F.col("lumpsum_items").isNotNull()))


def undeliverable_digests(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF
                          ) -> DataFrame:
    """The run's messages that cannot be sent, with the reason."""
    from ..functions.text import is_blank
    m = _messages(spark, root, as_of).where(~F.col("deliverable"))
    return m.select("account", "kind", "investor", "to_address", "n_items",
                    F.when(is_blank("to_address"), "no_address").otherwise("bad_address")
                    .alias("reason"))


def outbox_run_summary(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF
                       ) -> DataFrame:
    """Per account and message kind: messages, items, undeliverable and recipients."""
    m = _messages(spark, root, as_of)
    return m.groupBy("account", "kind").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("n_items").cast("long").alias("n_items"),
        F.count(F.when(~F.col("deliverable"), 1)).alias("n_undeliverable"),
        F.count_distinct("to_address").alias("n_recipients"))


def outbox_review_sample(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF
                         ) -> DataFrame:
    """A reproducible sample of about 1% of the run's messages, at least one per account.

    A message is kept when its id's first four hex digits are below 656 of
    65536, plus each account's smallest id; ids are content hashes, so the
    same run always gives the same sample.
    """
    m = _messages(spark, root, as_of).select("account", "message_id", "kind", "to_address")
    smallest = m.groupBy("account").agg(F.min("message_id").alias("smallest"))
    bucket = F.conv(F.substring("message_id", 1, 4), 16, 10).cast("int")
    return (m.join(F.broadcast(smallest), "account", "inner")
            .where((bucket < 656) | (F.col("message_id") == F.col("smallest")))
            .select("account", "message_id", "kind", "to_address"))


def boundary_day_repeats(spark: SparkSession, root: str,
                         first_as_of: datetime = C.EXAMPLE_FIRST_AS_OF,
                         last_as_of: datetime = C.EXAMPLE_LAST_AS_OF) -> DataFrame:
    """Lump-sum orders confirmed by two consecutive weekly runs.

    All runs are computed in one pass: each trade is routed to the runs whose
    days hold it, then an order's runs are matched with the run a week earlier.
    """
    sched = Schedule(first_as_of, last_as_of)
    runs = (_lumpsum_items(spark, root, sched, extra=("order_no",))
            .select("account", "order_no", "run_date").distinct())
    prev = runs.select("account", "order_no",
                       F.col("run_date").alias("prev_run_date"))
    later = runs.withColumn("prev_run_date", F.date_sub("run_date", sched.every_days))
    return later.join(prev, ["account", "order_no", "prev_run_date"], "inner").select(
        "account", "order_no", "run_date", "prev_run_date")


def leading_placeholder_guard(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF
                              ) -> DataFrame:
    """Per account, whether the run's first joined lump-sum row holds a zero placeholder."""
    t = _tables(spark, root)
    pairs = D.lumpsum_pairs(t.client_master, t.lumpsum_txns, Schedule.single(as_of),
                            RunConfig(as_of=as_of))
    return D.leading_rows(pairs).select("account", "order_no", "amount_text", "guard_hit")


def _sip_snapshot_rows(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    t = _tables(spark, root)
    pairs = D.sip_pairs(t.client_master, t.sip_registrations, Schedule.single(as_of),
                        RunConfig(as_of=as_of).days)
    return pairs.withColumnsRenamed({"txn_file": "sip_file", "txn_row": "sip_row"})


def sip_window_snapshot(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF,
                        out: str | None = None) -> DataFrame:
    """Write the run's joined SIP rows, null names included, as an audit snapshot."""
    from ..sources.snapshots import SIP_SNAPSHOT_SCHEMA, read_snapshot, write_snapshot
    out = out or fresh_dir(spark, "sip_snapshot")
    write_snapshot(_sip_snapshot_rows(spark, root, as_of), out, SIP_SNAPSHOT_SCHEMA,
                   [as_of.date()])
    return read_snapshot(spark, out, SIP_SNAPSHOT_SCHEMA, [as_of.date()])


def lumpsum_join_snapshot(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Write the run's joined lump-sum rows after the date and type filters,
    before the amount threshold, as an audit snapshot."""
    from ..functions.text import parse_amount_text
    from ..sources.snapshots import LUMPSUM_SNAPSHOT_SCHEMA, read_snapshot, write_snapshot
    t = _tables(spark, root)
    pairs = D.lumpsum_pairs(t.client_master, t.lumpsum_txns, Schedule.single(as_of),
                            RunConfig(as_of=as_of))
    rows = pairs.withColumns({"investment_amt": parse_amount_text("investment_amt"),
                              "txn_date": F.col("txn_day")})
    out = out or fresh_dir(spark, "lumpsum_snapshot")
    write_snapshot(rows, out, LUMPSUM_SNAPSHOT_SCHEMA, [as_of.date()])
    return read_snapshot(spark, out, LUMPSUM_SNAPSHOT_SCHEMA, [as_of.date()])


def snapshot_round_trip(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF
                        ) -> DataFrame:
    """Write the SIP snapshot to a fresh folder and return what reads back."""
    return sip_window_snapshot(spark, root, as_of, out=fresh_dir(spark, "round_trip"))


# --- row filters and joins --------------------------------------------------

def sip_trailing_window(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF,
                        days: int = 7) -> DataFrame:
    """SIP rows submitted in the trailing window ending at ``as_of``."""
    return X.sip_trailing_window(_tables(spark, root).sip_registrations, as_of, days)


def lumpsum_from_date(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF,
                      days: int = 7) -> DataFrame:
    """Lump-sum rows traded on or after the report's from-date."""
    return X.lumpsum_from_date(_tables(spark, root).lumpsum_txns, as_of, days)


def purchase_type_filter(spark: SparkSession, root: str, types=(C.PURCHASE_TYPE,)) -> DataFrame:
    """Lump-sum rows of the wanted transaction types."""
    return X.filter_txn_type(_tables(spark, root).lumpsum_txns, types)


def lumpsum_fill_missing(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """Lump-sum rows with missing values filled as the digests need."""
    return X.fill_missing(_tables(spark, root).lumpsum_txns, compat)


def lumpsum_min_amount(spark: SparkSession, root: str, minimum=10000) -> DataFrame:
    """Lump-sum rows whose own amount reaches the minimum."""
    return X.min_amount(_tables(spark, root).lumpsum_txns, minimum)


def client_sip_join(spark: SparkSession, root: str) -> DataFrame:
    """Every SIP row paired with its client's master rows."""
    t = _tables(spark, root)
    return X.join_clients_sips(t.client_master, t.sip_registrations)


def client_lumpsum_join(spark: SparkSession, root: str) -> DataFrame:
    """Every lump-sum row paired with its client's master rows."""
    t = _tables(spark, root)
    return X.join_clients_lumpsums(t.client_master, t.lumpsum_txns)


# --- message rendering ------------------------------------------------------

FIRM_TEMPLATE_CLOSING = ("If any detail above does not match your records, reply to this "
                         "message and we will look into it.")


def rendered_message_bodies(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF
                            ) -> DataFrame:
    """Each digest's HTML body rendered from a firm template: greeting, the
    numbered items and a closing signed with the account's sender and firm.

    The accounts table has one row per distributor and is broadcast.
    """
    from ..functions.render import MessageTemplate, render_body
    t = _tables(spark, root)
    sched, cfg = Schedule.single(as_of), RunConfig(as_of=as_of)
    digests = R.run_digests(t.client_master, t.sip_registrations, t.lumpsum_txns, sched, cfg)
    firms = t.accounts.select("account", "firm_name", "sender_name")
    template = MessageTemplate(closing=FIRM_TEMPLATE_CLOSING,
                               signature="{sender_name}<br>{firm_name}")
    d = digests.join(F.broadcast(firms), "account", "left")
    body = render_body(F.col("kind"), F.col("items"),
                       {"investor": F.col("investor"), "firm_name": F.col("firm_name"),
                        "sender_name": F.coalesce("sender_name", "firm_name")}, template)
    return d.select("account", "run_date", "kind", "investor", "to_address", "n_items",
                    body.alias("body"))
