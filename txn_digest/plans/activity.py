"""Ledger, activity and estimate jobs over registrations and orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.text import scheme_key
from ..operators import activity as A
from ..operators import ledger as L
from ..operators.identity import client_identity_groups as _identity_groups
from ..session import fresh_dir, prepare
from ..sources.daily import TransactionLog
from ..sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(prepare(spark), root)


def sip_registry_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert all SIP registration rows into a registry keyed by registration number."""
    ledger = L.versioned_ledger(spark, out or fresh_dir(spark, "sip_registry"), "sip_reg_no",
                               latest=True)
    state = ledger.merge(L.sip_state(_tables(spark, root).sip_registrations))
    return L.sip_registry_view(state)


def lumpsum_order_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Insert all lump-sum rows into an order ledger, once per order number."""
    ledger = L.versioned_ledger(spark, out or fresh_dir(spark, "order_ledger"), "order_no",
                               latest=False)
    state = ledger.merge(L.order_state(_tables(spark, root).lumpsum_txns))
    return L.order_ledger_view(state)


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return L.sip_registry(_tables(spark, root).sip_registrations)


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return L.order_ledger(_tables(spark, root).lumpsum_txns)


def weekly_sip_registrations_by_account(spark: SparkSession, root: str) -> DataFrame:
    """New SIP registrations, closed ones and instalment value per account and week."""
    return A.weekly_sip_registrations(_registry(spark, root))


def rolling_7day_sip_counts(spark: SparkSession, root: str,
                            first_day: date = C.EXAMPLE_FIRST_DAY,
                            last_day: date = C.EXAMPLE_LAST_DAY) -> DataFrame:
    """Registrations submitted in the seven days ending each day, per account."""
    return A.rolling_7day_counts(_registry(spark, root), first_day, last_day)


def sip_installment_calendar(spark: SparkSession, root: str,
                             horizon: date = C.EXAMPLE_HORIZON) -> DataFrame:
    """Due instalment dates of every live SIP up to a horizon."""
    return A.sip_installment_calendar(_registry(spark, root), horizon)


def late_sip_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Registrations exported too late for a weekly window, per account and week."""
    return A.late_sip_registrations(_tables(spark, root).sip_registrations)


def lumpsum_inflow_by_scheme(spark: SparkSession, root: str) -> DataFrame:
    """Purchase inflow per account, scheme and month."""
    return A.lumpsum_inflow_by_scheme(_orders(spark, root))


def top_schemes_by_inflow(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each account's top schemes by purchase inflow."""
    return A.top_schemes_by_inflow(_orders(spark, root), k)


def client_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per master client: SIP registrations, purchases and last activity day."""
    t = _tables(spark, root)
    return A.client_activity_summary(t.client_master, t.sip_registrations,
                                     L.order_ledger(t.lumpsum_txns))


def lumpsum_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000
                             ) -> DataFrame:
    """Per account, approximate median, 90th and 99th percentile purchase amounts.

    ``percentile_approx`` keeps a bounded summary per account in each task
    (relative rank error ``1 / accuracy``) and merges them after the shuffle.
    """
    p = A.purchases(_orders(spark, root))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy("account").agg(F.count(F.lit(1)).alias("n_purchases"), q.alias("q"))
            .select("account", "n_purchases",
                    *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                      for i, name in enumerate(("p50", "p90", "p99"))]))


def heavy_hitter_schemes(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Scheme spelling keys carrying more than ``share`` of all lump-sum rows.

    Counts are combined map-side, so only one partial count per key and task
    is shuffled; the counts reported are exact.
    """
    rows = _tables(spark, root).lumpsum_txns.select(scheme_key("scheme").alias("scheme_key"))
    counts = rows.groupBy("scheme_key").agg(F.count(F.lit(1)).alias("est_rows"))
    total = rows.count()
    return counts.where(F.col("est_rows") > F.lit(share * total))


def client_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Client codes linked across accounts by shared addresses."""
    return _identity_groups(_tables(spark, root).client_master)


def sip_book_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each account's live SIPs month by month: opened with, gained, lost, closed with."""
    return A.sip_book_by_month(_tables(spark, root).sip_registrations)


def transactions_by_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load newly landed transaction files into the log by day at ``out``, which runs can
    read in place of the landed tables, and return all rows that it holds."""
    log = TransactionLog(prepare(spark), out or fresh_dir(spark, "transactions"))
    log.add_landed(root)
    return log.read()
