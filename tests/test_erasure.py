"""Erasing a client from stored runs, compared with runs that never knew the client."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import rows
from conftest import data_dir
from txn_digest.config import RunConfig, Schedule
from txn_digest.plans import erasure
from txn_digest.plans import runs as R
from txn_digest.session import prepare
from txn_digest.sources.tables import Tables

RUNS = Schedule(datetime(2024, 3, 4, 9), datetime(2024, 3, 18, 9))


def listed(df):
    return sorted(df.select(*[F.col(c).cast("string") for c in df.columns]).fillna("-").collect())


def files(store):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(store) for name in names if name.endswith(".parquet")}


class Small:
    """Two clients who share a name and an address, and others. All made up for the tests."""

    def __init__(self, spark):
        self.client_master = rows.clients(spark, [
            ("DST-1", "A1", "Asha", "a@x.example", 2), ("DST-1", "A2", "Asha", "a@x.example", 3),
            ("DST-1", "A3", "Ravi", None, 4), ("DST-2", "A1", "Mina", "m@x.example", 2)])
        self.sip_registrations = rows.sips(spark, [
            (1, "DST-1", "A1", "Alpha", "500", "01-03-2024", 2), (2, "DST-1", "A2", "Beta", "700", "02-03-2024", 3),
            (3, "DST-1", "A3", "Beta", "900", "02-03-2024", 4), (4, "DST-2", "A1", "Beta", "900", "12-03-2024", 2)])
        self.lumpsum_txns = rows.lumpsums(spark, [
            (1, "DST-1", "A1", "ASHA", "Gamma", "20,000", "11-03-2024", 3),
            (2, "DST-1", "A3", "RAVI", "Gamma", "30,000", "02-03-2024", 4),
            (3, "DST-1", "A1", "ASHA", "Gamma", "100", "16-03-2024", 5)])
        self.accounts = rows.accounts(spark, ["DST-1", "DST-2"])


def without(tables, account, ucc):
    other = ~(F.col("account").eqNullSafe(account) & F.col("ucc").eqNullSafe(ucc))
    return [t.where(other) for t in (tables.client_master, tables.sip_registrations, tables.lumpsum_txns)]


def test_a_shared_message_keeps_the_others_items_and_nothing_else_is_written(spark, scratch):
    tables = Small(prepare(spark))
    erasure.store_runs(tables, scratch, RUNS)
    store, before = erasure.RunStore(spark, scratch), files(scratch)
    expected = R.backfill(*without(tables, "DST-1", "A1"), tables.accounts, os.path.join(scratch, "other"), RUNS)
    store.erase("DST-1", "A1", tables.accounts)
    assert listed(store.read("outbox")) == listed(expected)
    asha = store.read("outbox").where("investor = 'Asha'").collect()
    assert [(m.kind, m.n_items) for m in asha] == [("sip_single", 1)] and "Alpha" not in asha[0].body
    after = files(scratch)
    assert all(after.get(name) == time for name, time in before.items() if "account=DST-2" in name)
    for name in after:  # no file under the store still names the client's own scheme or code
        if f"{os.sep}other{os.sep}" not in name:
            texts = str(spark.read.parquet(name).collect())
            assert "Alpha" not in texts and ("'A1'" not in texts or "account=DST-2" in name)
    again = listed(store.read("outbox"))
    store.erase("DST-1", "A1", tables.accounts)
    store.erase("DST-1", "unknown", tables.accounts)
    assert listed(store.read("outbox")) == again


def test_stored_runs_are_packed_tightly(spark, scratch):
    erasure.store_runs(Small(prepare(spark)), scratch, RUNS)
    data = [name for name in files(scratch) if "account=" in name]
    assert {pq.read_metadata(name).row_group(0).column(0).compression for name in data} == {"ZSTD"}


@pytest.mark.parametrize("stop_at", ["outbox", "lumpsum_snapshot"])
def test_a_stopped_erasure_is_finished_by_the_next(spark, scratch, monkeypatch, stop_at):
    tables = Small(prepare(spark))
    erasure.store_runs(tables, scratch, RUNS)
    store = erasure.RunStore(spark, scratch)
    expected = R.backfill(*without(tables, "DST-1", "A1"), tables.accounts, os.path.join(scratch, "other"), RUNS)
    replace = store._replace
    with monkeypatch.context() as patch:
        patch.setattr(store, "_replace", lambda name, *rest: 1 / 0 if name == stop_at else replace(name, *rest))
        with pytest.raises(ZeroDivisionError):
            store.erase("DST-1", "A1", tables.accounts)
    store.erase("DST-1", "unknown", tables.accounts)
    assert listed(store.read("outbox")) == listed(expected)
    for name in ("sip_snapshot", "lumpsum_snapshot"):
        assert store.read(name).where("account = 'DST-1' and ucc = 'A1'").isEmpty()


def test_the_outbox_equals_runs_that_never_knew_the_client(spark, scratch):
    root = data_dir("odd")
    tables = Tables(prepare(spark), root)
    client = ("DST-10007", "K00000303")
    schedule = Schedule(datetime(2024, 1, 8, 9), datetime(2024, 6, 30, 9))
    expected = R.backfill(*without(tables, *client), tables.accounts, scratch, schedule, RunConfig())
    assert listed(erasure.client_erasure(spark, root, *client)) == listed(expected)
