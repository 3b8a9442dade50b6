"""Row filters and client joins for SIP and lump-sum transactions.

All functions are ``DataFrame -> DataFrame`` over the landed tables'
columns. Filters are plain predicates, so Catalyst moves them below the
client join; joins are equi-joins on ``(account, ucc)`` and AQE chooses a
broadcast or sort-merge plan from runtime sizes, splitting skewed keys.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import Schedule
from ..functions.text import parse_amount_text, parse_date_day, parse_date_text, ts_lit

LUMPSUM_TEXT_COLUMNS = ("ucc", "investor", "scheme", "txn_date", "txn_type")
_US_PER_DAY = 86_400_000_000


def filter_trailing_window(df: DataFrame, col: str, as_of: datetime, days: int = 7
                           ) -> DataFrame:
    """Rows whose timestamp ``col`` lies in ``[as_of - days, as_of]``, both ends
    inclusive; NULL times are out. The time of day counts: a date-only value
    on the first day falls before the window unless ``as_of`` is at midnight."""
    start = as_of - timedelta(days=days)
    return df.where(F.col(col).between(ts_lit(start), ts_lit(as_of)))


def filter_from_date(df: DataFrame, col: str, as_of: datetime, days: int = 7) -> DataFrame:
    """Rows whose day ``col`` is on or after ``date(as_of) - days``; no upper bound,
    as the portal's report from-date sets none."""
    return df.where(F.col(col) >= F.lit(as_of.date() - timedelta(days=days)))


def filter_txn_type(df: DataFrame, types=("Purchase (PIP)",)) -> DataFrame:
    """Rows whose ``txn_type`` equals one of ``types`` exactly; NULL never matches."""
    return df.where(F.col("txn_type").isin(list(types)))


def fill_missing(lumpsums: DataFrame, compat: bool = False) -> DataFrame:
    """NULL amounts become ``'0'``; with ``compat`` other NULL text becomes ``'0'`` too."""
    fills = {"investment_amt": "0"}
    if compat:
        fills.update({c: "0" for c in LUMPSUM_TEXT_COLUMNS})
    return lumpsums.fillna(fills)


def filter_min_amount(df: DataFrame, col: str, minimum=10000) -> DataFrame:
    """Rows whose own amount ``col`` is at least ``minimum`` (per row, not per investor)."""
    return df.where(F.col(col) >= F.lit(minimum).cast("decimal(18,2)"))


def sip_trailing_window(sips: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """SIP rows submitted in the trailing window, with ``submitted_at`` parsed."""
    return filter_trailing_window(
        sips.withColumn("submitted_at", parse_date_text("submission_date")), "submitted_at",
        as_of, days)


def lumpsum_from_date(lumpsums: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Lump-sum rows traded on or after the from-date, with ``txn_day`` parsed."""
    return filter_from_date(lumpsums.withColumn("txn_day", parse_date_day("txn_date")),
                            "txn_day", as_of, days)


def min_amount(lumpsums: DataFrame, minimum=10000) -> DataFrame:
    """Lump-sum rows whose amount text is valid and at least ``minimum``, with ``amount``."""
    return filter_min_amount(lumpsums.withColumn("amount", parse_amount_text("investment_amt")),
                             "amount", minimum)


def master_rows(clients: DataFrame, compat: bool = False) -> DataFrame:
    """Client master rows keyed for a join; ``compat`` reads a NULL code as ``'nan'``."""
    ucc = F.coalesce("ucc", F.lit("nan")) if compat else F.col("ucc")
    return clients.select("account", ucc.alias("ucc"), "investor", "email",
                          F.col("source_file").alias("master_file"),
                          F.col("row_no").alias("master_row"))


def join_clients_sips(clients: DataFrame, sips: DataFrame) -> DataFrame:
    """Pairs of a master row and a SIP row with the same account and exact code."""
    s = sips.select("account", "ucc", "sip_reg_no", "scheme", "installment_amt",
                    "submission_date", "start_date",
                    F.col("source_file").alias("sip_file"), F.col("row_no").alias("sip_row"))
    return master_rows(clients).join(s, ["account", "ucc"], "inner").select(
        "account", "ucc", "investor", "email", "master_file", "master_row", "sip_reg_no",
        "scheme", "installment_amt", "submission_date", "start_date", "sip_file", "sip_row")


def join_clients_lumpsums(clients: DataFrame, lumpsums: DataFrame) -> DataFrame:
    """Pairs of a master row and a lump-sum row; the master's name wins."""
    t = lumpsums.select("account", "ucc", F.col("investor").alias("report_investor"),
                        "order_no", "scheme", "investment_amt", "txn_date", "txn_type",
                        F.col("source_file").alias("txn_file"), F.col("row_no").alias("txn_row"))
    return master_rows(clients).join(t, ["account", "ucc"], "inner").select(
        "account", "ucc", "investor", "report_investor", "email", "master_file", "master_row",
        "order_no", "scheme", "investment_amt", "txn_date", "txn_type", "txn_file", "txn_row")


def _floor_div(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def _slots(lo: Column, hi: Column, n_runs: int) -> Column:
    # greatest/least skip NULLs, so a missing time must be ruled out first.
    known = lo.isNotNull() & hi.isNotNull()
    lo = F.greatest(lo, F.lit(0))
    hi = F.least(hi, F.lit(n_runs - 1))
    return F.when(known & (lo <= hi), F.sequence(lo, hi)).otherwise(
        F.array().cast("array<long>"))


def time_window_slots(ts: Column, schedule: Schedule, days: int) -> Column:
    """Indexes k of the runs whose window ``[as_of_k - days, as_of_k]`` holds ``ts``.

    ``as_of_k`` lies in ``[ts, ts + days]``, so k runs from
    ``ceil((ts - first) / step)`` to ``floor((ts + days - first) / step)``; with
    the usual weekly schedule a row lands in one run, or two on a boundary.
    """
    step = schedule.every_days * _US_PER_DAY
    diff = F.unix_micros(ts) - F.unix_micros(ts_lit(schedule.first_as_of))
    lo = -_floor_div(-diff, step)
    hi = _floor_div(diff + F.lit(days * _US_PER_DAY), step)
    return _slots(lo, hi, schedule.n_runs)


def day_window_slots(day: Column, schedule: Schedule, days: int) -> Column:
    """Indexes k of the runs whose day window ``[date(as_of_k) - days, date(as_of_k)]`` holds ``day``."""
    diff = F.datediff(day, F.lit(schedule.first_as_of.date())).cast("long")
    step = schedule.every_days
    lo = -_floor_div(-diff, step)
    hi = _floor_div(diff + F.lit(days), step)
    return _slots(lo, hi, schedule.n_runs)


def with_runs(df: DataFrame, slots: Column, schedule: Schedule) -> DataFrame:
    """One copy of each row per run it belongs to, with that run's ``run_date``."""
    first_day = F.lit(schedule.first_as_of.date())
    return (df.withColumn("run_k", F.explode(slots))
            .withColumn("run_date", F.date_add(first_day, (F.col("run_k") * schedule.every_days)
                                               .cast("int")))
            .drop("run_k"))
