"""Code suggestions, people per period and hand-overs, against plain Python."""

from __future__ import annotations

import os
import shutil
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import rows as made
from conftest import data_dir
from test_golden import AS_OF as FILES_AS_OF
from test_golden import _files, _summary
from test_notices import rows
from txn_digest.config import RunConfig
from txn_digest.functions import sql_text as S
from txn_digest.functions.render import MessageTemplate
from txn_digest.plans import confirmations, tracking
from txn_digest.plans.reports import files_to_outbox
from txn_digest.sources.tables import read_table


def apart(a, b):
    """0, 1 or more typing errors."""
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b))
    return 1 if any(long[:i] + long[i + 1:] == short for i in range(len(long))) else 2


def suggestions(masters, txns):
    known, counts = defaultdict(set), defaultdict(int)
    for account, ucc in masters:
        if ucc is not None:
            known[account].add(ucc)
    for account, ucc in txns:
        if ucc is not None and ucc.strip(" ") and ucc not in known[account]:
            counts[account, ucc] += 1
    plain = lambda code: code.strip(" ").upper()
    found = {k: {(c, d) for c in known[k[0]] if (d := apart(plain(k[1]), plain(c))) < 2} for k in counts}
    return {(a, u, c, d, counts[a, u], len(found[a, u])) for a, u in counts for c, d in found[a, u]}


def test_suggested_codes_are_one_error_away(spark):
    for folder in ("sf0.001", "odd"):
        root = data_dir(folder)
        pairs = lambda table: [(r["account"], r["ucc"]) for r in rows(root, table, "1 AS one")]
        expected = suggestions(pairs("client_master"), pairs("sip_registrations") + pairs("lumpsum_txns"))
        assert set(map(tuple, tracking.client_code_suggestions(spark, root).collect())) == expected
    # Made-up codes: every kind of error, swapped characters, short and blank ones.
    masters = [("A", c) for c in ("AB12", "ab12", "B", "12", "AAB", None)] + [("B", "AB13")]
    txns = [("A", c) for c in (" ab12", "AB2", "AB132", "A12", "BA12", "C", "1", "AB", " ", None, "AB1", "AB1")]
    frame = lambda own: spark.createDataFrame(own, "account string, ucc string")
    got = tracking.K.client_code_suggestions(frame(masters), frame(txns)).collect()
    assert set(map(tuple, got)) == suggestions(masters, txns) and len(got) == len(set(got))


def test_people_are_counted_once_in_each_period(spark, scratch):
    root = data_dir("sf0.01")
    people, active = defaultdict(set), defaultdict(set)
    for c in rows(root, "client_master", f"{S.email_key('email')} AS person"):
        if c["person"]:
            people[c["account"], c["ucc"]].add(c["person"])
    for table, time in (("sip_registrations", "submission_date"), ("lumpsum_txns", "txn_date")):
        for r in rows(root, table, f"{S.date_day(time)} AS day"):
            if (day := r["day"]) and r["ucc"] is not None:
                for period, start in (("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1)),
                                      ("quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)),
                                      ("year", day.replace(month=1, day=1))):
                    active[r["account"], period, start] |= people[r["account"], r["ucc"]]
    expected = {k: len(v) for k, v in active.items() if v}
    for _ in range(2):  # the second time from the stored summaries alone
        got = {(r.account, r.period, r.period_start): r.n_recipients
               for r in tracking.recipients_by_period(spark, root, os.path.join(scratch, "people")).collect()}
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in expected.items())


def test_each_message_is_handed_over_once_unless_it_changed(spark, scratch):
    root, as_of = data_dir("sf0.01"), datetime(2024, 4, 15, 10, 30)
    times, last, expected = [as_of + timedelta(days=d) for d in (0, 7, 14)], {}, set()
    for at in times:  # every run is made anew over what was exported by then
        tables = os.path.join(scratch, f"{at:%d}")
        for name in ("accounts", "client_master", "sip_registrations", "lumpsum_txns"):
            table = read_table(spark, root, name)
            if "exported_at" in table.columns:
                table = table.where(F.col("exported_at") <= F.lit(at))
            table.write.parquet(os.path.join(tables, name + ".parquet"))
        for r in confirmations.weekly_outbox_run(spark, tables, as_of).where("deliverable").collect():
            if last.get(r.message_id) != r.body:
                expected.add((at, "changed" if r.message_id in last else "new", r.message_id, r.body))
                last[r.message_id] = r.body
    given = lambda df: sorted((r.handed_over_at, r.change, r.message_id, r.body) for r in df.collect())
    out, cut = os.path.join(scratch, "handover"), os.path.join(scratch, "cut")
    tracking.outbox_handover(spark, root, as_of, times[:1], out)
    for _ in range(2):
        assert given(tracking.outbox_handover(spark, root, as_of, times, out)) == sorted(expected)
    # Stopped before the hand-overs were recorded: they are made again, not twice.
    shutil.copytree(os.path.join(out, "messages"), os.path.join(cut, "messages"))
    assert given(tracking.outbox_handover(spark, root, as_of, times, cut)) == sorted(expected)
    assert {c for _, c, *_ in expected} == {"new", "changed"}


@pytest.mark.parametrize("compat", [False, True])
def test_earlier_mail_runs_from_files(spark, scratch, compat):
    template = MessageTemplate(greeting="Hello {investor}!")
    out = files_to_outbox(spark, _files(spark), made.accounts(spark, ["A1"]), scratch,
                          RunConfig(as_of=FILES_AS_OF, compat=compat, template=template))
    assert all(r.body.startswith('<div dir="ltr"><p>Hello ') for r in out.collect())
    if compat:  # namesakes share a message, and the master's second data line is left out
        assert _summary(out) == [("lumpsum", "Ann Example", "ann@example.com", 2),
                                 ("sip_multi", "Bo Example", "bo2@example.com", 2),
                                 ("sip_single", "Ann Example", "ann@example.com", 1)]
