"""Streaming jobs over a folder of landed tables, drained once and read back.

Each job streams ``<root>/<table>.parquet`` (and any later files landed
beside it under the same name prefix) into its tables under ``out``, a fresh
folder in the shared folder unless given, and returns what they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ledger as L
from ..session import fresh_dir, prepare
from ..sources.tables import read_table, table_path
from . import landed

DIGESTS = ("batch_id bigint, account string, run_date date, kind string, investor string, to_address string, "
           "n_items bigint, items array<struct<item_no: bigint, scheme: string, start_date: string, amount: string>>, "
           "body string, deliverable boolean")

def _schema(spark: SparkSession, root: str, table: str):
    return spark.read.parquet(table_path(root, table)).schema


def sip_registry_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The SIP registry kept current from the stream of landed SIP rows."""
    prepare(spark)
    out = out or fresh_dir(spark, "sip_registry_stream")
    registry = landed.keep_registry_current(
        spark, root, _schema(spark, root, "sip_registrations"), out)
    state = registry.state()
    if state is None:
        return L.sip_registry(read_table(spark, root, "sip_registrations").limit(0))
    return L.sip_registry_view(state)


def lumpsum_stream_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One alert per large purchase order from the stream of landed lump-sum rows."""
    prepare(spark)
    out = out or fresh_dir(spark, "lumpsum_alerts")
    alerts = landed.alert_large_purchases(
        spark, root, _schema(spark, root, "lumpsum_txns"), out).state()
    if alerts is None:
        return spark.createDataFrame([], "order_no bigint, account string, ucc string, scheme string, "
                                         "amount decimal(18,2), txn_day date, exported_at timestamp")
    return alerts.select("order_no", "account", "ucc", "scheme", "amount", "txn_day", "exported_at")


def sip_daily_counts_stream(spark: SparkSession, root: str, out: str | None = None
                            ) -> DataFrame:
    """Daily SIP submission counts per account from the stream, late rows dropped."""
    prepare(spark)
    out = out or fresh_dir(spark, "sip_daily_counts")
    state = landed.count_daily_submissions(
        spark, root, _schema(spark, root, "sip_registrations"), out).state()
    if state is None:
        return spark.createDataFrame([], "account string, day date, n_rows bigint, "
                                         "n_registrations bigint")
    return landed.daily_counts(state)


def sip_confirmations_on_arrival(spark: SparkSession, root: str, out: str | None = None
                                 ) -> DataFrame:
    """SIP confirmation digests produced as each export lands."""
    prepare(spark)
    out = out or fresh_dir(spark, "sip_on_arrival")
    clients = read_table(spark, root, "client_master")
    sink = landed.confirm_on_arrival(spark, root, _schema(spark, root, "sip_registrations"),
                                     clients, out)
    return spark.read.schema(DIGESTS).parquet(sink).select(
        "batch_id", "account", "run_date", "kind", "investor", "to_address", "n_items", "items",
        "body", "deliverable")
