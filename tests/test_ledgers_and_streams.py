"""Ledger merges are order-free and idempotent; streams survive restarts."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import rows
from compare import norm
from conftest import data_dir
from txn_digest.operators import ledger as L
from txn_digest.plans import activity
from txn_digest.sources.tables import read_table, table_path
from txn_digest.streaming import jobs, landed


def _rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_registry_is_the_same_for_any_batches_order_and_replay(spark, scratch):
    rows = read_table(spark, data_dir("sf0.001"), "sip_registrations")
    whole = L.sip_registry(rows)
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    order = [2, 0, 1, 0]
    ledger = L.versioned_ledger(spark, scratch, "sip_reg_no", latest=True)
    for i in order:
        ledger.merge(L.sip_state(parts[i]))
    assert _rows(L.sip_registry_view(ledger.state())) == _rows(whole)


def test_order_ledger_keeps_the_earliest_listing(spark, scratch):
    rows = read_table(spark, data_dir("sf0.001"), "lumpsum_txns")
    parts = rows.randomSplit([1.0, 1.0], seed=3)
    ledger = L.versioned_ledger(spark, scratch, "order_no", latest=False)
    for part in (parts[1], parts[0], parts[1]):
        ledger.merge(L.order_state(part))
    assert _rows(L.order_ledger_view(ledger.state())) == _rows(L.order_ledger(rows))


def _land(spark, root, table, folder, n_files, order_by="exported_at"):
    """Copy a table into ``folder`` as ``n_files`` files in landing order."""
    df = pq.read_table(table_path(root, table)).to_pandas().sort_values(
        [order_by, "source_file", "row_no"]).reset_index(drop=True)
    size = -(-len(df) // n_files)
    for i in range(n_files):
        part = df.iloc[i * size:(i + 1) * size]
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False),
                       os.path.join(folder, f"{table}_{i:03d}.parquet"))
    return df


def test_registry_stream_survives_restart_and_replay(spark, scratch):
    root = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    df = _land(spark, root, "sip_registrations", landing, 3)
    schema = spark.read.parquet(table_path(root, "sip_registrations")).schema
    out = os.path.join(scratch, "out")
    landed.keep_registry_current(spark, landing, schema, out, files_per_batch=1)
    # A re-landed copy of the first file arrives after a restart.
    pq.write_table(pa.Table.from_pandas(df.iloc[:50], preserve_index=False),
                   os.path.join(landing, "sip_registrations_900.parquet"))
    registry = landed.keep_registry_current(spark, landing, schema, out, files_per_batch=1)
    got = L.sip_registry_view(registry.state())
    assert _rows(got) == _rows(activity.sip_registry_merge(spark, root))


def test_alerts_stream_never_alerts_an_order_twice(spark, scratch):
    root = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    df = _land(spark, root, "lumpsum_txns", landing, 4)
    schema = spark.read.parquet(table_path(root, "lumpsum_txns")).schema
    out = os.path.join(scratch, "out")
    first = landed.alert_large_purchases(spark, landing, schema, out, files_per_batch=1).state().count()
    alerts = landed.alert_large_purchases(spark, landing, schema, out, files_per_batch=1).state()
    assert alerts.count() == first
    assert alerts.select("order_no").distinct().count() == first
    rows = read_table(spark, root, "lumpsum_txns")
    from txn_digest.functions.text import parse_amount_text
    expected = (rows.where((F.col("txn_type") == "Purchase (PIP)")
                           & (parse_amount_text("investment_amt") >= 10000))
                .select("order_no").distinct().count())
    assert first == expected
    assert len(df) == rows.count()


def test_daily_counts_stream_equals_batch_counts(spark, scratch):
    root = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(spark, root, "sip_registrations", landing, 3)
    schema = spark.read.parquet(table_path(root, "sip_registrations")).schema
    state = landed.count_daily_submissions(spark, landing, schema,
                                           os.path.join(scratch, "out"), files_per_batch=1)
    got = landed.daily_counts(state.state())
    from txn_digest.functions.text import parse_date_text
    rows = (read_table(spark, root, "sip_registrations")
            .withColumn("s", parse_date_text("submission_date"))
            .where(F.col("s").isNotNull()
                   & (F.col("exported_at") <= F.col("s") + F.expr("INTERVAL 7 DAYS"))))
    expected = rows.groupBy("account", F.to_date("s").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("sip_reg_no").alias("n_registrations"))
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_on_arrival_confirms_each_registration_once(spark, scratch):
    root = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    df = _land(spark, root, "sip_registrations", landing, 3)
    schema = spark.read.parquet(table_path(root, "sip_registrations")).schema
    clients = read_table(spark, root, "client_master")
    out = os.path.join(scratch, "out")
    landed.confirm_on_arrival(spark, landing, schema, clients, out, files_per_batch=1)
    pq.write_table(pa.Table.from_pandas(df.iloc[:80], preserve_index=False),
                   os.path.join(landing, "sip_registrations_900.parquet"))
    landed.confirm_on_arrival(spark, landing, schema, clients, out, files_per_batch=1)
    confirmed = spark.read.parquet(os.path.join(out, "confirmed"))
    assert confirmed.count() == confirmed.select("sip_reg_no").distinct().count()
    from txn_digest.functions.text import parse_date_text
    valid = (read_table(spark, root, "sip_registrations")
             .where(parse_date_text("submission_date").isNotNull())
             .join(clients, ["account", "ucc"], "left_semi")
             .select("sip_reg_no").distinct().count())
    assert confirmed.count() == valid
    digests = spark.read.parquet(os.path.join(out, "digests"))
    assert digests.where(F.col("n_items") < 1).count() == 0


SIP_SCHEMA = ("sip_reg_no long, account string, ucc string, scheme string, installment_amt string, "
              "frequency string, submission_date string, start_date string, sip_status string, "
              "exported_at timestamp, row_no long, source_file string")


def _land_sips(spark, landing, name, *rows):
    """Made-up registrations ``(number, client code, submission date, export day)``, landed
    as a folder of part files."""
    full = [(n, "A", ucc, "Fund", "500", "Monthly", day, "01-02-2024", "Active",
             datetime(2024, 1, exported), n, name) for n, ucc, day, exported in rows]
    spark.createDataFrame(full, SIP_SCHEMA).write.parquet(
        os.path.join(landing, f"sip_registrations_{name}.parquet"))


def test_a_future_date_does_not_shut_out_later_rows(spark, scratch):
    schema = spark.createDataFrame([], SIP_SCHEMA).schema
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land_sips(spark, landing, "a", (1, "7", "05-01-2042", 6))
    landed.count_daily_submissions(spark, landing, schema, out)
    _land_sips(spark, landing, "b", (2, "8", "05-01-2024", 6))
    days = landed.daily_counts(landed.count_daily_submissions(spark, landing, schema, out).state())
    assert sorted(r.day.year for r in days.collect()) == [2024, 2042]


def test_a_corrected_client_code_is_confirmed(spark, scratch):
    schema = spark.createDataFrame([], SIP_SCHEMA).schema
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    clients = spark.createDataFrame(
        [("A", "7", "Asha", "asha@example.com", None, 2, "m")],
        "account string, ucc string, investor string, email string, tax_status string, row_no long, "
        "source_file string")
    _land_sips(spark, landing, "a", (1, "7x", "05-01-2024", 6))
    landed.confirm_on_arrival(spark, landing, schema, clients, out)
    _land_sips(spark, landing, "b", (1, "7", "05-01-2024", 9))
    digests = spark.read.parquet(landed.confirm_on_arrival(spark, landing, schema, clients, out))
    assert [r.investor for r in digests.collect()] == ["Asha"]


def test_confirmations_of_an_empty_export_table_are_an_empty_table(spark, scratch):
    rows.clients(spark, []).write.parquet(os.path.join(scratch, "client_master.parquet"))
    rows.sips(spark, []).write.parquet(os.path.join(scratch, "sip_registrations.parquet"))
    out = jobs.sip_confirmations_on_arrival(spark, scratch)
    assert out.count() == 0 and out.columns[:3] == ["batch_id", "account", "run_date"]
