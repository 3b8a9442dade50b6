"""Confirmation items and per-recipient digests.

A run's *items* are client-master rows paired with the transactions that
qualify for the run. A *digest* gathers one recipient's items into an
ordered ``items`` array and renders its HTML body. Items are ordered by the
master row's ``(source_file, row_no)``, then the transaction's, which is the
order in which the exports list them.

Every builder takes a :class:`Schedule`, so the same plan serves one run or a
whole backfill of weekly runs: each transaction is routed to the runs whose
window holds it (one run, or two on a boundary day) before the join, and all
grouping keys start with ``run_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import RunConfig, Schedule
from ..functions.render import DEFAULT_TEMPLATE, MessageTemplate, render_body
from ..functions.text import (format_amount, is_good_email, is_zero_amount_text,
                              parse_amount_text, parse_date_day, parse_date_text)
from ..session import shared_dir
from .ranking import rank_within
from .transactions import day_window_slots, master_rows, time_window_slots, with_runs

ITEM_KEY = ("master_file", "master_row", "txn_file", "txn_row")
ITEM_COLUMNS = ("run_date", "account", "family", "investor", "email", "scheme", "start_date",
                "amount") + ITEM_KEY
SHARE_ROWS = 1_000_000
DIGEST_COLUMNS = ("account", "run_date", "kind", "investor", "to_address", "n_items", "items",
                  "body", "deliverable")


def sip_pairs(clients: DataFrame, sips: DataFrame, schedule: Schedule, days: int = 7,
              compat: bool = False) -> DataFrame:
    """Master rows joined to the SIP rows submitted inside each run's window."""
    ucc = F.coalesce("ucc", F.lit("nan")) if compat else F.col("ucc")
    s = sips.select("account", ucc.alias("ucc"), "sip_reg_no", "scheme", "installment_amt",
                    "start_date", parse_date_text("submission_date").alias("submitted_at"),
                    F.col("source_file").alias("txn_file"), F.col("row_no").alias("txn_row"))
    s = with_runs(s, time_window_slots(F.col("submitted_at"), schedule, days), schedule)
    return master_rows(clients, compat).join(s, ["account", "ucc"], "inner")


def sip_items(pairs: DataFrame, extra=()) -> DataFrame:
    """SIP items in the shared item shape; items without a master name are dropped.

    ``extra`` names pair columns to carry along, such as ``sip_reg_no``.
    """
    return (pairs.where(F.col("investor").isNotNull())
            .select("run_date", "account", F.lit("sip").alias("family"), "investor", "email",
                    "scheme", "start_date", F.col("installment_amt").alias("amount"), *ITEM_KEY,
                    *extra))


def lumpsum_pairs(clients: DataFrame, lumpsums: DataFrame, schedule: Schedule,
                  config: RunConfig = RunConfig(), compat: bool = False) -> DataFrame:
    """Master rows joined to lump sums of a wanted type traded inside each run's days.

    A lump-sum table without a ``txn_type`` column, or a row whose
    ``type_listed`` flag is false, was exported already filtered by type and
    passes the type test.
    """
    ucc = F.coalesce("ucc", F.lit("nan")) if compat else F.col("ucc")
    type_ok = F.col("txn_type").isin(list(config.purchase_types))
    if "type_listed" in lumpsums.columns:
        type_ok = type_ok | ~F.col("type_listed")
    t = (lumpsums.where(type_ok)
         .select("account", ucc.alias("ucc"), F.col("investor").alias("report_investor"),
                 "order_no", "scheme", "investment_amt",
                 parse_date_day("txn_date").alias("txn_day"),
                 F.col("source_file").alias("txn_file"), F.col("row_no").alias("txn_row")))
    t = with_runs(t, day_window_slots(F.col("txn_day"), schedule, config.days), schedule)
    m = master_rows(clients, compat)
    if compat:
        m = m.fillna({"investor": "0", "email": "0"})
    return m.join(t, ["account", "ucc"], "inner")


def lumpsum_items(pairs: DataFrame, config: RunConfig = RunConfig(), extra=()) -> DataFrame:
    """Lump-sum items: valid amounts of at least the minimum, per row, with a master name."""
    amount = parse_amount_text("investment_amt")
    return (pairs.where(F.col("investor").isNotNull()
                        & (amount >= F.lit(config.minimum).cast("decimal(18,2)")))
            .select("run_date", "account", F.lit("lumpsum").alias("family"), "investor", "email",
                    "scheme", F.lit(None).cast("string").alias("start_date"),
                    format_amount(amount).alias("amount"), *ITEM_KEY, *extra))


def _item_key() -> Column:
    return F.struct(*[F.col(c) for c in ITEM_KEY])


def leading_rows(pairs: DataFrame) -> DataFrame:
    """Per run and account, the first joined row in item order and whether its
    amount is the zero placeholder (missing, ``0`` or another zero amount).

    One row per (run, account), so the result is bounded by the accounts table.
    """
    key = _item_key()
    return (pairs.groupBy("run_date", "account")
            .agg(F.min(key).alias("first_key"),
                 F.min_by("order_no", key).alias("order_no"),
                 F.min_by("investment_amt", key).alias("amount_text"))
            .withColumn("guard_hit", is_zero_amount_text("amount_text")))


def drop_leading_placeholder(pairs: DataFrame) -> DataFrame:
    """Drop one copy of each run and account's first joined row when its amount
    is the zero placeholder, flagging the account's rows with ``guard_hit``.

    The per-account lead row is an aggregate joined back (one row per run and
    account, so broadcast); only the lead row's identical copies are numbered
    by a window, never a whole account.
    """
    shared_dir(pairs.sparkSession)
    # Three branches read the pairs; the run's pairs (one week, one type) are
    # written once to the shared folder instead of scanning the table three times.
    pairs = pairs.checkpoint(eager=True)
    lead = leading_rows(pairs).select("run_date", "account", "first_key", "guard_hit")
    flagged = pairs.join(F.broadcast(lead), ["run_date", "account"], "inner")
    is_first = _item_key() == F.col("first_key")
    rest = flagged.where(~is_first).withColumn("copy_no", F.lit(2))
    twins = Window.partitionBy("run_date", "account").orderBy(*ITEM_KEY)
    head = flagged.where(is_first).withColumn("copy_no", F.row_number().over(twins))
    rows = rest.unionByName(head)
    return (rows.where(~(F.col("guard_hit") & (F.col("copy_no") == 1)))
            .drop("first_key", "copy_no"))


def lumpsum_items_compat(pairs: DataFrame, config: RunConfig = RunConfig()) -> DataFrame:
    """Lump-sum items under the first-row zero guard of compatibility mode.

    When an account's first joined row carries a zero amount, that one row is
    dropped and the account's other rows skip the threshold, their amounts
    shown as read (missing as ``0``). Otherwise every row needs a valid amount
    of at least the minimum and is shown formatted.
    """
    rows = drop_leading_placeholder(pairs)
    amount = parse_amount_text("investment_amt")
    kept = F.col("guard_hit") | F.coalesce(
        amount >= F.lit(config.minimum).cast("decimal(18,2)"), F.lit(False))
    shown = F.when(F.col("guard_hit"), F.coalesce("investment_amt", F.lit("0"))).otherwise(
        format_amount(amount))
    return (rows.where(kept)
            .select("run_date", "account", F.lit("lumpsum").alias("family"), "investor", "email",
                    "scheme", F.lit(None).cast("string").alias("start_date"),
                    shown.alias("amount"), *ITEM_KEY))


def select_message_fields(pairs: DataFrame, family: str, config: RunConfig = RunConfig(),
                          compat: bool = False) -> DataFrame:
    """Joined rows as items of the shared shape (address, name, scheme, start
    date and amount as shown, plus the item order key)."""
    if family == "sip":
        return sip_items(pairs)
    return lumpsum_items_compat(pairs, config) if compat else lumpsum_items(pairs, config)


def recipient_keys(by_address: bool = True) -> list[str]:
    """A recipient: (account, investor, email), or (account, investor) by name only."""
    return ["account", "investor"] + (["email"] if by_address else [])


def count_by_investor(items: DataFrame, by_address: bool = True) -> DataFrame:
    """Items per recipient and run; NULL names were dropped with the items."""
    return (items.groupBy("run_date", *recipient_keys(by_address))
            .agg(F.count(F.lit(1)).alias("n_items")))


def split_by_frequency(counts: DataFrame) -> DataFrame:
    """Mark recipients with one item ``single`` and the others ``multi``."""
    return counts.withColumn("segment", F.when(F.col("n_items") == 1, "single")
                             .otherwise("multi"))


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """Each account's recipients ranked by item count, most first, then by
    name and address (NULL first); ranks run 1.. without gaps or ties.

    Accounts can be very large, so the ranking spreads each account over
    many tasks (:func:`rank_within`) instead of one window partition.
    """
    return rank_within(counts, ["account"], [F.col("n_items").desc(), F.col("investor").asc(),
                                             F.col("email").asc_nulls_first()], "freq_rank")


def account_shares(*transactions: DataFrame) -> DataFrame:
    """Into how many shares each account's recipients are dealt: one for every
    ``SHARE_ROWS`` transactions listed. One row per account."""
    listed = transactions[0].select("account")
    for table in transactions[1:]:
        listed = listed.unionByName(table.select("account"))
    return listed.groupBy("account").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(SHARE_ROWS)).cast("int").alias("shares"))


def deal_items(items: DataFrame, shares: DataFrame) -> DataFrame:
    """Bring the items of each account together in one task, or in several when the account
    has more than one share. All items of a recipient come together, so grouping them and
    writing a partition per account and run need no further shuffle."""
    share = F.pmod(F.hash("investor", "email"), F.col("shares"))
    return (items.join(F.broadcast(shares), "account").withColumn("share", share).drop("shares")
            .repartition("account", "share"))


def collect_items(items: DataFrame, by_address: bool = True, by_family: bool = False
                  ) -> DataFrame:
    """One row per recipient and run (and family, with ``by_family``) with its
    items' entries in item order.

    ``collect_list`` is combined map-side; ``sort_array`` on the struct, whose
    first fields are the item order key, then fixes the order.
    """
    entry = F.struct(*[F.col(c) for c in ITEM_KEY], "scheme", "start_date", "amount", "email",
                     "family")
    keys = ["run_date", *recipient_keys(by_address)] + (["family"] if by_family else [])
    if "share" in items.columns:  # a recipient has one share, so this only keeps the items where they are
        keys.append("share")
    return items.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("entries"))


def number_items(entries: Column) -> Column:
    """Entries as ``(item_no, scheme, start_date, amount)``, numbered from 1."""
    return F.transform(entries, lambda e, i: F.struct(
        (i + 1).cast("long").alias("item_no"), e["scheme"].alias("scheme"),
        e["start_date"].alias("start_date"), e["amount"].alias("amount")))


def last_recipient(entries: Column) -> Column:
    """The address on the last item, even when it is NULL."""
    return F.element_at(entries, -1)["email"]


def group_digests(items: DataFrame, by_address: bool = True,
                  template: MessageTemplate = DEFAULT_TEMPLATE, by_family: bool = False
                  ) -> DataFrame:
    """One digest per recipient and run (and per family of items, with
    ``by_family``, when SIP and lump-sum items come in one table).

    With ``by_address`` a recipient is ``(account, investor, email)``, a NULL
    email being a value of its own. Without it a recipient is ``(account,
    investor)`` and the message goes to the address of its last item.
    """
    grouped = collect_items(items, by_address, by_family)
    entries = F.col("entries")
    n_items = F.size(entries).cast("long")
    family = F.element_at(entries, 1)["family"]
    kind = (F.when(family == "lumpsum", "lumpsum").when(n_items == 1, "sip_single")
            .otherwise("sip_multi"))
    to_address = F.col("email") if by_address else last_recipient(entries)
    out = grouped.select("run_date", "account", "investor", to_address.alias("to_address"),
                         n_items.alias("n_items"), kind.alias("kind"),
                         number_items(entries).alias("items"))
    return out.select(
        "account", "run_date", "kind", "investor", "to_address", "n_items", "items",
        render_body(F.col("kind"), F.col("items"), {"investor": F.col("investor")},
                    template).alias("body"),
        is_good_email("to_address").alias("deliverable"))


def run_pairs(clients: DataFrame, sips: DataFrame, lumpsums: DataFrame, schedule: Schedule,
              config: RunConfig = RunConfig()) -> DataFrame:
    """Both kinds' qualifying transactions, routed to their runs, joined to the
    master in a single join, so the master is read and shuffled once.

    ``amount_text`` holds each row's amount as exported; ``family`` tells
    the kinds apart. Rows whose ``submitted_at`` or ``txn_day`` is parsed already are
    taken as they are.
    """
    submitted = (F.col("submitted_at") if "submitted_at" in sips.columns
                 else parse_date_text("submission_date"))
    traded = F.col("txn_day") if "txn_day" in lumpsums.columns else parse_date_day("txn_date")
    s = sips.select("account", "ucc", F.lit("sip").alias("family"), "scheme",
                    F.col("installment_amt").alias("amount_text"), "start_date",
                    submitted.alias("submitted_at"),
                    F.col("source_file").alias("txn_file"), F.col("row_no").alias("txn_row"))
    s = with_runs(s, time_window_slots(F.col("submitted_at"), schedule, config.days),
                  schedule).drop("submitted_at")
    type_ok = F.col("txn_type").isin(list(config.purchase_types))
    if "type_listed" in lumpsums.columns:
        type_ok = type_ok | ~F.col("type_listed")
    lump = (lumpsums.where(type_ok)
            .select("account", "ucc", F.lit("lumpsum").alias("family"), "scheme",
                    F.col("investment_amt").alias("amount_text"),
                    F.lit(None).cast("string").alias("start_date"),
                    traded.alias("txn_day"),
                    F.col("source_file").alias("txn_file"), F.col("row_no").alias("txn_row")))
    lump = with_runs(lump, day_window_slots(F.col("txn_day"), schedule, config.days),
                     schedule).drop("txn_day")
    return master_rows(clients).join(s.unionByName(lump), ["account", "ucc"], "inner")


def run_items(pairs: DataFrame, config: RunConfig = RunConfig()) -> DataFrame:
    """Items of both kinds from :func:`run_pairs`: SIP amounts as exported,
    lump sums of at least the minimum shown formatted; no master name, no item."""
    value = parse_amount_text("amount_text")
    is_sip = F.col("family") == "sip"
    keep = F.col("investor").isNotNull() & (
        is_sip | F.coalesce(value >= F.lit(config.minimum).cast("decimal(18,2)"), F.lit(False)))
    amount = F.when(is_sip, F.col("amount_text")).otherwise(format_amount(value))
    return pairs.where(keep).select("run_date", "account", "family", "investor", "email",
                                    "scheme", "start_date", amount.alias("amount"), *ITEM_KEY)


def run_digest_table(clients: DataFrame, sips: DataFrame, lumpsums: DataFrame,
                     schedule: Schedule, config: RunConfig = RunConfig(),
                     shares: DataFrame | None = None) -> DataFrame:
    """SIP and lump-sum digests of every run from one join and one grouping;
    a recipient with both kinds gets one digest of each. With the ``shares`` of
    :func:`account_shares` the digests come dealt by account."""
    items = run_items(run_pairs(clients, sips, lumpsums, schedule, config), config)
    if shares is not None:
        items = deal_items(items, shares)
    return group_digests(items, template=config.template, by_family=True)


def run_digest_counts(clients: DataFrame, sips: DataFrame, lumpsums: DataFrame,
                      schedule: Schedule, config: RunConfig = RunConfig()) -> DataFrame:
    """The rows of :func:`run_digest_table` without items and body: items are counted,
    not gathered."""
    items = run_items(run_pairs(clients, sips, lumpsums, schedule, config), config)
    counts = (items.groupBy("run_date", "account", "family", "investor",
                            F.col("email").alias("to_address"))
              .agg(F.count(F.lit(1)).alias("n_items")))
    kind = (F.when(F.col("family") == "lumpsum", "lumpsum")
            .when(F.col("n_items") == 1, "sip_single").otherwise("sip_multi"))
    return counts.select("account", "run_date", kind.alias("kind"), "investor", "to_address",
                         "n_items", is_good_email("to_address").alias("deliverable"))


def sip_digests(clients: DataFrame, sips: DataFrame, schedule: Schedule,
                config: RunConfig = RunConfig(), compat: bool = False) -> DataFrame:
    """SIP digests of every run in ``schedule``."""
    pairs = sip_pairs(clients, sips, schedule, config.days, compat)
    return group_digests(select_message_fields(pairs, "sip"), by_address=not compat, template=config.template)


def lumpsum_digests(clients: DataFrame, lumpsums: DataFrame, schedule: Schedule,
                    config: RunConfig = RunConfig(), compat: bool = False) -> DataFrame:
    """Lump-sum digests of every run in ``schedule``."""
    pairs = lumpsum_pairs(clients, lumpsums, schedule, config, compat)
    return group_digests(select_message_fields(pairs, "lumpsum", config, compat),
                         by_address=not compat, template=config.template)
