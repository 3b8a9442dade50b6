"""Messages beside the weekly confirmations, against plain Python over the sample tables."""

from __future__ import annotations

import calendar
import html
import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import duckdb
import pytest

from conftest import data_dir
from txn_digest.functions import sql_text as S
from txn_digest.plans import confirmations, notices
from txn_digest.plans.runs import read_outbox

AS_OF = datetime(2024, 4, 15, 10, 30)
FIRST, LAST = datetime(2024, 1, 8, 9), datetime(2024, 6, 30, 9)


def rows(root, name, columns):
    """Rows of a table as dictionaries, with parsed columns from the reference functions."""
    found = duckdb.execute(f"SELECT *, {columns} FROM read_parquet('{os.path.join(root, name)}.parquet')")
    names = [d[0] for d in found.description]
    return [dict(zip(names, r)) for r in found.fetchall()]


def people(root):
    found = defaultdict(set)
    for c in rows(root, "client_master", "1 AS one"):
        if c["ucc"] is not None and c["investor"] is not None:
            found[c["account"], c["ucc"]].add((c["investor"], c["email"]))
    return found


def by_recipient(root, txns, key):
    """``txns``: (kind, account, ucc, item), gathered by recipient and sorted by ``key``."""
    known, messages = people(root), defaultdict(set)
    for kind, account, ucc, item in txns:
        for investor, email in known.get((account, ucc), ()):
            messages[account, kind, investor, email].add(item)
    return {k: sorted(v, key=key) for k, v in messages.items()}


def sent(df, fields):
    found = df.collect()
    got = {(r.account, r.kind, r.investor, r.to_address): [tuple(i[f] for f in fields) for i in r["items"]] for r in found}
    assert len(got) == len(found) == len({r.message_id for r in found})
    for r in found:
        assert [i.item_no for i in r["items"]] == list(range(1, r.n_items + 1))
        assert r.content_type == "text/html" and r.subject
    return got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_exports_are_confirmed_once_and_nothing_else(spark, folder):
    root = data_dir(folder)
    runs = [FIRST + timedelta(days=7 * k) for k in range((LAST - FIRST).days // 7 + 1)]
    known, seen, late = people(root), set(), defaultdict(list)
    sips = rows(root, "sip_registrations", f"{S.date_text('submission_date')} AS at")
    trades = rows(root, "lumpsum_txns", f"{S.date_text('txn_date')} AS at, {S.amount_text('investment_amt')} AS value")
    for kind, own in (("sip_late", sips), ("lumpsum_late", trades)):
        for r in own:
            if r["at"] is None or (r["account"], r["ucc"]) not in known or r["exported_at"] > LAST:
                continue
            if kind == "lumpsum_late" and (r["txn_type"] != "Purchase (PIP)" or r["value"] is None or r["value"] < 10000):
                continue
            key = kind, r["sip_reg_no"] if kind == "sip_late" else r["order_no"]
            for run in runs:  # every run is replayed
                inside = (run - timedelta(days=7) <= r["at"] <= run if kind == "sip_late" else
                          run.date() - timedelta(days=7) <= r["at"].date() <= run.date())
                if inside and r["exported_at"] <= run:
                    seen.add(key)
                elif inside:
                    amount = r["installment_amt"] if kind == "sip_late" else f"{r['value']:,.2f}"
                    late[key].append((r["exported_at"], r["source_file"], r["row_no"], r["account"], r["ucc"], r["scheme"], amount))
    txns = [(key[0], *min(own)[3:5], (key[1], *min(own)[5:])) for key, own in late.items() if key not in seen]
    got = sent(notices.missed_confirmation_catchup(spark, root, FIRST, LAST), ("txn_id", "scheme", "amount"))
    assert got == by_recipient(root, txns, key=lambda i: i[0]) and got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reversals_are_those_that_a_week_brought(spark, folder):
    root = data_dir(folder)
    listings = defaultdict(list)
    for r in rows(root, "sip_registrations", "1 AS one"):
        listings[r["sip_reg_no"]].append((r["exported_at"], r["source_file"], r["row_no"], r["sip_status"], r["account"],
                                          r["ucc"], r["scheme"]))

    def closed(own, at):
        own = sorted({x for x in own if x[0] <= at}, key=lambda x: x[:3])
        shut = [x[3] in ("Rejected", "Cancelled") for x in own]
        return own[-1] if own and shut[-1] and not all(shut[:-1]) else None

    for since in (None, datetime(2024, 1, 20)):
        txns = [("sip_reversal", own[4], own[5], (n, own[6], own[3])) for n, ls in listings.items()
                if (own := closed(ls, AS_OF)) and not closed(ls, since or AS_OF - timedelta(days=7))]
        got = sent(notices.sip_reversal_notices(spark, root, AS_OF, since), ("sip_reg_no", "scheme", "sip_status"))
        assert got == by_recipient(root, txns, key=lambda i: i[0])


def instalments(start, frequency, last):
    for k in range(10_000):
        if frequency in ("Daily", "Weekly"):
            due = start + timedelta(days=k * (7 if frequency == "Weekly" else 1))
        else:
            month = start.month - 1 + k * (3 if frequency == "Quarterly" else 1)
            year, month = start.year + month // 12, month % 12 + 1
            due = date(year, month, min(start.day, calendar.monthrange(year, month)[1]))
        if due > last:
            return
        yield due


@pytest.mark.parametrize("as_of", [AS_OF, datetime(2024, 2, 24), datetime(2024, 8, 30, 23)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reminders_hold_each_instalment_of_the_next_week(spark, folder, as_of):
    root = data_dir(folder)
    latest = {}
    for r in rows(root, "sip_registrations", f"{S.date_day('start_date')} AS start"):
        key = r["exported_at"], r["source_file"], r["row_no"]
        if r["sip_reg_no"] not in latest or key > latest[r["sip_reg_no"]][0]:
            latest[r["sip_reg_no"]] = key, r
    last = as_of.date() + timedelta(days=7)
    txns = [("sip_reminder", r["account"], r["ucc"], (n, r["scheme"], due, r["installment_amt"]))
            for n, (_, r) in latest.items() if r["sip_status"] in ("Registered", "Active") and r["start"] and r["frequency"]
            for due in instalments(r["start"], r["frequency"], last) if due > as_of.date()]
    got = sent(notices.sip_installment_reminders(spark, root, as_of), ("sip_reg_no", "scheme", "due_date", "amount"))
    assert got == by_recipient(root, txns, key=lambda i: (i[2], i[0])) and got


@pytest.mark.parametrize("month", [date(2024, 4, 1), date(2024, 2, 1)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statements_add_up_the_orders_of_a_month(spark, folder, month):
    root, first = data_dir(folder), {}
    for r in rows(root, "lumpsum_txns", f"{S.date_day('txn_date')} AS day, {S.amount_text('investment_amt')} AS value"):
        key = r["exported_at"], r["source_file"], r["row_no"]
        if r["order_no"] not in first or key < first[r["order_no"]][0]:
            first[r["order_no"]] = key, r
    known, sums = people(root), defaultdict(lambda: defaultdict(list))
    for _, r in first.values():
        if r["day"] and r["day"].replace(day=1) == month and r["value"] is not None and r["txn_type"] is not None:
            for investor, email in known.get((r["account"], r["ucc"]), ()):
                scheme = " ".join(x for x in r["scheme"].upper().split(" ") if x)
                sums[r["account"], "statement", investor, email][scheme, r["txn_type"]].append(r["value"])
    expected = {k: [(*what, len(v), sum(v)) for what, v in sorted(own.items())] for k, own in sums.items()}
    df = notices.monthly_investor_statements(spark, root, month)
    assert sent(df, ("scheme_key", "txn_type", "n_orders", "total")) == expected and expected
    for r in df.collect():
        assert r.run_date == month.replace(day=calendar.monthrange(month.year, month.month)[1])
        assert all(html.escape(i.scheme_key, quote=False).replace('"', "&quot;") in r.body and f"{i.total:,.2f}" in r.body
                   for i in r["items"])


def test_series_replace_only_themselves(spark, scratch):
    root, out = data_dir("sf0.001"), os.path.join(scratch, "outbox")
    confirmed = {r.message_id for r in confirmations.weekly_outbox_run(spark, root, AS_OF, out).collect()}
    reminded = {r.message_id for r in notices.sip_installment_reminders(spark, root, AS_OF, out).collect()}
    notices.sip_installment_reminders(spark, root, AS_OF, out)
    assert {r.message_id for r in read_outbox(spark, out).collect()} == confirmed
    assert sorted(r.message_id for r in spark.read.parquet(out).collect()) == sorted(confirmed | reminded)
    # A run that has nothing left to say empties its own partitions and no others.
    confirmations.weekly_outbox_run(spark, root, AS_OF, out, minimum=Decimal("1e12"), days=0)
    assert {r.message_id for r in spark.read.parquet(out).collect()} == reminded
