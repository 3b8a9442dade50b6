"""Jobs that write messages of their own kinds into the outbox, beside a run's
confirmations: late confirmations, instalment reminders, reversal notices and monthly
statements."""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..config import RunConfig, Schedule
from ..functions.render import MessageTemplate
from ..operators import notices as N
from ..operators.ledger import order_ledger, sip_registry
from ..session import fresh_dir, prepare, shared_dir
from ..sources.tables import Tables
from . import runs as R

LATE = MessageTemplate(intro="The following transactions reached us too late for our weekly confirmations.")
REMINDER = MessageTemplate(intro="The following SIP instalments fall due within the next week.",
                           closing="Please keep enough money in your bank account on these days.")
REVERSAL = MessageTemplate(intro="The following SIP registrations will not go ahead as we had reported.")
STATEMENT = MessageTemplate(intro="These are your mutual fund transactions of the month, added up by scheme.")
LATE_LINE = "<p>{item_no}. {scheme}<br>Amount: ₹{amount}</p>"
REMINDER_LINE = "<p>{item_no}. {scheme}<br>Due on {due_date}: ₹{amount}</p>"
REVERSAL_LINE = "<p>{item_no}. {scheme}<br>Registration {sip_reg_no}: {sip_status}</p>"

STATEMENT_LINE = "<p>{item_no}. {scheme_key}<br>{txn_type}: ₹{total} (orders: {n_orders})</p>"


def _sent(messages: DataFrame, accounts: DataFrame, out: str, run_date: date, series: str,
          subject: str | None = None) -> DataFrame:
    """Write the messages as a series of their own and return them with their items."""
    shared_dir(accounts.sparkSession)
    wrapped = R.build_envelope(messages, accounts, subject, keep=("items",)).checkpoint(eager=True)
    R.write_outbox(wrapped, out, [run_date], series)
    return wrapped


def missed_confirmation_catchup(spark: SparkSession, root: str, first_as_of: datetime = C.EXAMPLE_FIRST_AS_OF,
                                last_as_of: datetime = C.EXAMPLE_LAST_AS_OF, out: str | None = None,
                                **settings) -> DataFrame:
    """Confirm the transactions that every weekly run from ``first_as_of`` to ``last_as_of``
    missed because they were exported too late. ``settings`` are those of :class:`RunConfig`."""
    t = Tables(prepare(spark), root)
    missed = N.missed_transactions(t.client_master, t.sip_registrations, t.lumpsum_txns,
                                   Schedule(first_as_of, last_as_of), RunConfig(as_of=last_as_of, **settings))
    messages = N.recipient_messages(missed, t.client_master, ("txn_id",), ("txn_id", "scheme", "amount"),
                                    last_as_of.date(), LATE, LATE_LINE)
    return _sent(messages, t.accounts, out or fresh_dir(spark, "outbox"), last_as_of.date(), "late")


def sip_installment_reminders(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF,
                              out: str | None = None) -> DataFrame:
    """Remind investors of the instalments of their live SIPs due in the week after a run."""
    t = Tables(prepare(spark), root)
    due = N.due_instalments(sip_registry(t.sip_registrations), as_of.date())
    messages = N.recipient_messages(due, t.client_master, ("due_date", "sip_reg_no"),
                                    ("sip_reg_no", "scheme", "due_date", "amount"), as_of.date(), REMINDER, REMINDER_LINE)
    return _sent(messages, t.accounts, out or fresh_dir(spark, "outbox"), as_of.date(), "reminders",
                 "Upcoming SIP instalments")


def sip_reversal_notices(spark: SparkSession, root: str, as_of: datetime = C.EXAMPLE_AS_OF,
                         since: datetime | None = None, out: str | None = None) -> DataFrame:
    """Tell investors which SIPs listed as going ahead were rejected or cancelled between
    ``since`` (a week before, by default) and ``as_of``."""
    t = Tables(prepare(spark), root)
    gone = N.reversed_registrations(t.sip_registrations, as_of, since or as_of - timedelta(days=7))
    messages = N.recipient_messages(gone, t.client_master, ("sip_reg_no",), ("sip_reg_no", "scheme", "sip_status"),
                                    as_of.date(), REVERSAL, REVERSAL_LINE)
    return _sent(messages, t.accounts, out or fresh_dir(spark, "outbox"), as_of.date(), "reversals",
                 "SIP registrations that will not go ahead")


def monthly_investor_statements(spark: SparkSession, root: str, month: date = C.EXAMPLE_MONTH,
                                out: str | None = None) -> DataFrame:
    """Send each investor the sums of their orders of the month that starts on ``month``, by
    scheme and transaction type."""
    t = Tables(prepare(spark), root)
    last = month.replace(day=calendar.monthrange(month.year, month.month)[1])
    totals = N.scheme_totals(order_ledger(t.lumpsum_txns), t.client_master, month, last)
    messages = N.message_rows(totals, ("scheme_key", "txn_type", "n_orders", "total"), last, STATEMENT, STATEMENT_LINE,
                              {"total": lambda c: F.format_number(c, 2)})
    return _sent(messages, t.accounts, out or fresh_dir(spark, "outbox"), last, "statements",
                 f"Mutual Fund Statement {month:%m/%Y}")
