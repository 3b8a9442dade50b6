"""Plan shape: digests stay in the JVM, filters reach the scans, and no step
funnels a whole table through one partition."""

from __future__ import annotations

from datetime import datetime

from conftest import data_dir
from txn_digest.config import Schedule
from txn_digest.operators import digests as D
from txn_digest.operators.tracking import client_code_suggestions
from txn_digest.plans import confirmations, reports
from txn_digest.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_digest_plans_have_no_python_step_and_no_single_partition(spark):
    root = data_dir("sf0.001")
    for job in (confirmations.sip_confirmation_digests,
                confirmations.lumpsum_confirmation_digests,
                confirmations.lumpsum_confirmation_digests_compat):
        plan = _plan(job(spark, root))
        assert "PythonEval" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan


def test_scans_read_only_the_columns_they_use(spark):
    root = data_dir("sf0.001")
    plan = _plan(confirmations.sip_confirmation_digests(spark, root))
    assert "sip_status" not in plan and "tax_status" not in plan
    listing = _plan(reports.report_file_listing(spark, root))
    assert "content" not in listing.split("ReadSchema")[-1].split("\n")[0]


def test_code_spellings_are_not_broadcast(spark):
    clients = spark.createDataFrame([("a", "C1001")], "account string, ucc string")
    txns = spark.createDataFrame([("a", "C1002")], "account string, ucc string")
    joins = [line for line in _plan(client_code_suggestions(clients, txns)).split("\n") if "Join" in line and "key#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_dealt_items_are_grouped_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(D, "SHARE_ROWS", 50)  # so that accounts have several shares
    t = Tables(spark, data_dir("sf0.001"))
    args = (t.client_master, t.sip_registrations, t.lumpsum_txns, Schedule(datetime(2024, 3, 4, 9), datetime(2024, 4, 29, 9)))
    shares = D.account_shares(t.sip_registrations, t.lumpsum_txns)
    assert shares.where("shares > 1").count() > 1
    dealt, plain = D.run_digest_table(*args, shares=shares), D.run_digest_table(*args)
    moved = [[line for line in _plan(df).split("\n") if "Exchange hashpartitioning" in line and "investor" in line]
             for df in (dealt, plain)]
    assert not moved[0] and moved[1]
    assert plain.count() == dealt.count() and plain.exceptAll(dealt).isEmpty()
