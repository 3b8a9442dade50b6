"""A weekly backfill stopped part way resumes without losing or repeating runs."""

from __future__ import annotations

import os
from datetime import datetime

from compare import norm
from conftest import data_dir
from txn_digest.config import RunConfig, Schedule
from txn_digest.plans import runs as R
from txn_digest.sources.tables import Tables

FIRST = datetime(2024, 3, 4, 9, 0)
LAST = datetime(2024, 4, 29, 9, 0)


def _rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_resume_after_stop_equals_one_full_pass(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    args = (t.client_master, t.sip_registrations, t.lumpsum_txns, t.accounts)
    schedule = Schedule(FIRST, LAST)
    stopped = os.path.join(scratch, "stopped")
    R.backfill(*args, stopped, schedule, RunConfig(as_of=FIRST), runs_per_job=3, stop_after=1)
    assert len(R.completed_runs(spark, stopped)) == 3
    resumed = R.backfill(*args, stopped, schedule, RunConfig(as_of=FIRST), runs_per_job=3)
    full = R.backfill(*args, os.path.join(scratch, "full"), schedule, RunConfig(as_of=FIRST),
                      runs_per_job=100)
    assert _rows(resumed) == _rows(full)
    assert resumed.select("message_id").distinct().count() == resumed.count()
    assert len(R.completed_runs(spark, stopped)) == schedule.n_runs


def test_each_backfilled_run_equals_the_run_alone(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    args = (t.client_master, t.sip_registrations, t.lumpsum_txns, t.accounts)
    schedule = Schedule(FIRST, LAST)
    full = R.backfill(*args, os.path.join(scratch, "full"), schedule, RunConfig(as_of=FIRST))
    for k in (0, 4, schedule.n_runs - 1):
        as_of = schedule.as_of(k)
        alone = R.weekly_outbox_run(*args, os.path.join(scratch, f"run{k}"),
                                    RunConfig(as_of=as_of))
        assert _rows(full.where(full.run_date == as_of.date())) == _rows(alone)


def test_a_rerun_withdraws_messages_that_no_longer_hold(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    config, earlier = RunConfig(as_of=LAST), RunConfig(as_of=FIRST)
    args = (t.client_master, t.sip_registrations, t.lumpsum_txns, t.accounts)
    before = _rows(R.weekly_outbox_run(*args, scratch, earlier))
    whole = R.weekly_outbox_run(*args, scratch, config)
    gone = whole.select("account").first().account
    kept = _rows(whole.where(whole.account != gone))
    fewer = (t.client_master.where(t.client_master.account != gone), *args[1:])
    assert _rows(R.weekly_outbox_run(*fewer, scratch, config)) == kept
    assert _rows(R.weekly_outbox_run(t.client_master.limit(0), *args[1:], scratch, config)) == []
    assert _rows(R.read_outbox(spark, scratch, [earlier.run_date])) == before


def test_messages_of_a_run_that_was_not_recorded_are_replaced(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    args = (t.client_master, t.sip_registrations, t.lumpsum_txns, t.accounts)
    schedule, out = Schedule(FIRST, LAST), os.path.join(scratch, "stopped")
    R.weekly_outbox_run(*args, out, RunConfig(as_of=schedule.as_of(5)))
    resumed = R.backfill(*args, out, schedule, runs_per_job=3)
    assert _rows(resumed) == _rows(R.backfill(*args, os.path.join(scratch, "full"), schedule))
