"""Registries that exports are merged into: SIP registrations and lump-sum orders.

Exports list a registration or an order again and again, often with a new
status. A ledger keeps one row per key. Its state row carries the chosen
listing, the first or last export time and the set of sheet rows that listed
the key, so merging is a commutative, associative and idempotent union: any
split of the input into batches, in any order, merged any number of times,
gives the same ledger.

Ledger versions are immutable Parquet folders ``v<number>-<attempt>``; a
merge reads the newest complete version and writes the next into a folder of
its own, so a merge cut short leaves every complete version intact and a
retry never has to delete anything.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIP_VALUES = ("account", "ucc", "scheme", "installment_amt", "frequency", "submission_date",
              "start_date", "sip_status")
ORDER_VALUES = ("account", "ucc", "investor", "scheme", "investment_amt", "txn_date", "txn_type")
REGISTRY_COLUMNS = ("sip_reg_no",) + SIP_VALUES + ("exported_at", "first_exported_at",
                                                   "n_listings")
ORDER_LEDGER_COLUMNS = ("order_no",) + ORDER_VALUES + ("exported_at", "last_exported_at",
                                                       "n_listings")


def _listing() -> Column:
    """A sheet row listing a key. Gathered with ``collect_set``, which drops
    re-landed copies already in the map-side partial aggregation, so a key
    landed many times costs only its distinct listings."""
    return F.struct("source_file", "row_no")


def sip_state(rows: DataFrame) -> DataFrame:
    """Ledger state of a batch of SIP rows: the latest listing per registration
    (largest export time, then larger file, then larger row)."""
    latest = F.struct("exported_at", "source_file", "row_no", *SIP_VALUES)
    return rows.groupBy("sip_reg_no").agg(
        F.max(latest).alias("chosen"),
        F.min("exported_at").alias("edge_exported_at"),
        F.collect_set(_listing()).alias("listings"))


def order_state(rows: DataFrame) -> DataFrame:
    """Ledger state of a batch of lump-sum rows: the earliest listing per order
    (smallest export time, then smaller file, then smaller row)."""
    earliest = F.struct("exported_at", "source_file", "row_no", *ORDER_VALUES)
    return rows.groupBy("order_no").agg(
        F.min(earliest).alias("chosen"),
        F.max("exported_at").alias("edge_exported_at"),
        F.collect_set(_listing()).alias("listings"))


def merge_states(a: DataFrame, b: DataFrame, key: str, latest: bool) -> DataFrame:
    """Union two ledger states key by key."""
    pick = F.max if latest else F.min
    edge = F.min if latest else F.max
    return a.unionByName(b).groupBy(key).agg(
        pick("chosen").alias("chosen"),
        edge("edge_exported_at").alias("edge_exported_at"),
        F.array_distinct(F.flatten(F.collect_list("listings"))).alias("listings"))


def sip_registry_view(state: DataFrame) -> DataFrame:
    """The registry as users read it: one row per ``sip_reg_no``."""
    return state.select("sip_reg_no", *[F.col("chosen")[c].alias(c) for c in SIP_VALUES],
                        F.col("chosen")["exported_at"].alias("exported_at"),
                        F.col("edge_exported_at").alias("first_exported_at"),
                        F.size("listings").cast("long").alias("n_listings"))


def order_ledger_view(state: DataFrame) -> DataFrame:
    """The order ledger as users read it: one row per ``order_no``."""
    return state.select("order_no", *[F.col("chosen")[c].alias(c) for c in ORDER_VALUES],
                        F.col("chosen")["exported_at"].alias("exported_at"),
                        F.col("edge_exported_at").alias("last_exported_at"),
                        F.size("listings").cast("long").alias("n_listings"))


def sip_registry(rows: DataFrame) -> DataFrame:
    """The registry of a whole table in one pass."""
    return sip_registry_view(sip_state(rows))


def order_ledger(rows: DataFrame) -> DataFrame:
    """The order ledger of a whole table in one pass."""
    return order_ledger_view(order_state(rows))


class VersionedTable:
    """A table stored as numbered immutable versions under ``path``.

    Version ``n`` is ``combine(version before n, batch)``; re-running version
    ``n`` rebuilds it from the version before, so a replayed batch leaves the
    table as it was.
    """

    def __init__(self, spark: SparkSession, path: str, combine):
        self.spark, self.path, self.combine = spark, path, combine

    def _complete(self) -> dict[int, str]:
        """Complete versions and a folder holding each (attempts are identical)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            number = name[1:].split("-")[0]
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith("v") and number.isdigit() and fs.exists(done):
                found.setdefault(int(number), status.getPath().toString())
        return found

    def _versions(self) -> list[int]:
        return sorted(self._complete())

    def state(self, before: int | None = None) -> DataFrame | None:
        """The newest complete state, or the newest one older than ``before``."""
        complete = self._complete()
        versions = [v for v in sorted(complete) if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(complete[versions[-1]])

    def merge(self, batch: DataFrame, version: int | None = None) -> DataFrame:
        """Combine a batch into the table as ``version`` (default: the next one)."""
        if version is None:
            versions = self._versions()
            version = (versions[-1] + 1) if versions else 0
        current = self.state(before=version)
        merged = batch if current is None else self.combine(current, batch)
        target = os.path.join(self.path, f"v{version:010d}-{uuid.uuid4().hex[:12]}")
        merged.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)


def versioned_ledger(spark: SparkSession, path: str, key: str, latest: bool) -> VersionedTable:
    """A ledger keyed by ``key`` whose merges keep the latest or earliest listing."""
    return VersionedTable(spark, path, lambda a, b: merge_states(a, b, key, latest))
