"""The log of transactions by day: loads in any order, stops, and runs that read it."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from txn_digest.plans import activity, confirmations
from txn_digest.sources.daily import TransactionLog
from txn_digest.sources.tables import read_table


def listed(df):
    return sorted(df.select(*[F.col(c).cast("string") for c in df.columns]).fillna("-").collect())


def test_batches_in_any_order_and_again_give_the_same_rows(spark, scratch):
    root = data_dir("odd")
    whole = listed(activity.transactions_by_day(spark, root, os.path.join(scratch, "whole")))
    log = TransactionLog(spark, os.path.join(scratch, "parts"))
    for part in (2, 0, 1):
        for table in ("lumpsum_txns", "sip_registrations"):
            rows = read_table(spark, root, table)
            own = rows.where(F.pmod(F.xxhash64("row_no"), F.lit(3)) == part)
            assert log.add_batch(own, table, f"{table}-{part}")
            assert not log.add_batch(own, table, f"{table}-{part}")
    assert listed(log.read()) == whole


def test_a_load_cut_short_leaves_nothing_and_is_made_good(spark, scratch, monkeypatch):
    root = data_dir("sf0.001")
    whole = listed(activity.transactions_by_day(spark, root, os.path.join(scratch, "whole")))
    log = TransactionLog(spark, os.path.join(scratch, "cut"))
    journal = log.journal
    with monkeypatch.context() as patch:
        patch.setattr(log, "journal", None)  # the rows are written, their record is not
        patch.setattr(log, "_loaded", lambda: [])
        with pytest.raises(Exception):
            log.add_landed(root)
    assert os.listdir(log.rows) and log.journal == journal and log.read().count() == 0
    assert len(log.add_landed(root)) == 2 and log.add_landed(root) == []
    assert listed(log.read()) == whole


def test_runs_give_the_same_messages_and_open_only_their_days(spark, scratch):
    root, log = data_dir("sf0.01"), os.path.join(scratch, "log")
    as_of = datetime(2024, 4, 15, 10, 30)
    activity.transactions_by_day(spark, root, log)
    direct = listed(confirmations.weekly_outbox_run(spark, root, as_of))
    assert listed(confirmations.weekly_outbox_run(spark, root, as_of, log=log)) == direct and direct
    sips, lumpsums = TransactionLog(spark, log).run_tables(date(2024, 4, 8), date(2024, 4, 15))
    for rows in (sips, lumpsums):
        scan = rows._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1]
        assert "day#" in scan.split("PushedFilters")[0]
