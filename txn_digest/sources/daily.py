"""Landed transactions, parsed once and kept by day.

Exports repeat years of transactions, while a run needs a week of them. The log parses each
landed file once and writes its rows into folders by day, so a run opens only the days of
its window. A load is written under a name of its own and counts from the moment the
journal names it together with the files it holds: a load cut short leaves nothing that a
reader sees, and files loaded before are not opened again.
"""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_amount_text, parse_date_text
from .tables import as_timestamps, table_path

ROWS = ("source string, txn_id bigint, account string, ucc string, scheme string, txn_at timestamp, "
        "amount decimal(18,2), amount_text string, start_date string, txn_type string, "
        "exported_at timestamp, source_file string, row_no bigint")
COLUMNS = ("source", "txn_id", "account", "ucc", "scheme", "txn_at", "day", "amount", "amount_text",
           "start_date", "txn_type", "exported_at", "source_file", "row_no")
# Landed table: name of its rows in the log, and its columns for id, time, amount,
# start date and type.
TABLES = {
    "sip_registrations": ("sip", "sip_reg_no", "submission_date", "installment_amt", "start_date", None),
    "lumpsum_txns": ("lumpsum", "order_no", "txn_date", "investment_amt", None, "txn_type"),
}


def typed_rows(rows: DataFrame, table: str) -> DataFrame:
    """Rows of a landed table with their texts parsed, one for one. Invalid text gives null."""
    source, key, time, amount, start, kind = TABLES[table]
    text = lambda c: F.col(c) if c else F.lit(None).cast("string")
    return (rows.withColumn("txn_at", parse_date_text(time))
            .select(F.lit(source).alias("source"), F.col(key).alias("txn_id"), "account", "ucc", "scheme", "txn_at",
                    F.to_date("txn_at").alias("day"), parse_amount_text(amount).alias("amount"),
                    F.col(amount).alias("amount_text"), text(start).alias("start_date"), text(kind).alias("txn_type"),
                    "exported_at", "source_file", "row_no"))


class DailyLog:
    """Rows by day under ``path``, with a journal of the files or batches that they come from.
    ``schema`` lists the columns besides ``day``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.schema = spark, schema
        self.rows, self.journal = os.path.join(path, "rows"), os.path.join(path, "journal")

    def _loaded(self) -> list:
        try:
            return self.spark.read.schema("load string, batch string").parquet(self.journal).collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def new_rows(self, root: str, table: str) -> tuple[DataFrame, list[str]]:
        """The rows of the files of a landed table that the journal lacks, and these files.
        Landed files are taken never to change."""
        landed = self.spark.read.parquet(table_path(root, table))
        files = landed.inputFiles()
        new = sorted(set(files) - {r.batch for r in self._loaded()})
        if new and len(new) < len(files):
            landed = self.spark.read.schema(landed.schema).parquet(*new)
        return as_timestamps(landed), new

    def add(self, rows: DataFrame, batches: list[str]) -> None:
        """Write ``rows`` and record that they hold ``batches``."""
        load = uuid.uuid4().hex
        # A day that many rows share is split over several writers.
        (rows.withColumn("load", F.lit(load)).hint("rebalance", "day").sortWithinPartitions("day", "account")
         .write.mode("append").partitionBy("day", "load").parquet(self.rows))
        (self.spark.createDataFrame([(load, b) for b in batches], "load string, batch string").coalesce(1)
         .write.mode("append").parquet(self.journal))

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """All recorded rows, or those of the days from ``first`` to ``last``; only the
        folders of these days are opened."""
        loads = sorted({r.load for r in self._loaded()})
        schema = self.schema + ", day date, load string"
        if not loads:
            return self.spark.createDataFrame([], schema).drop("load")
        rows = self.spark.read.schema(schema).parquet(self.rows).where(F.col("load").isin(loads))
        if first is not None:
            rows = rows.where(F.col("day") >= F.lit(first))
        if last is not None:
            rows = rows.where(F.col("day") <= F.lit(last))
        return rows.drop("load")


class TransactionLog(DailyLog):
    """The typed rows of both transaction tables."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ROWS)

    def add_batch(self, rows: DataFrame, table: str, batch: str) -> bool:
        """Parse and write rows of a landed table that arrived as ``batch``, unless that
        was done before. Says whether they were written."""
        if batch in {r.batch for r in self._loaded()}:
            return False
        self.add(typed_rows(rows, table), [batch])
        return True

    def add_landed(self, root: str) -> list[str]:
        """Load the files of both transaction tables under ``root`` that are new since the
        last load, and return them."""
        added = []
        for table in TABLES:
            rows, new = self.new_rows(root, table)
            if new:
                self.add(typed_rows(rows, table), new)
                added += new
        return added

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        return super().read(first, last).select(*COLUMNS)

    def run_tables(self, first: date, last: date) -> tuple[DataFrame, DataFrame]:
        """SIP and lump-sum rows of some days, with the columns that confirmation runs read;
        their times are parsed already."""
        rows = self.read(first, last)
        own = lambda source, key: rows.where(F.col("source") == source).withColumnRenamed("txn_id", key)
        return (own("sip", "sip_reg_no").withColumnsRenamed({"amount_text": "installment_amt", "txn_at": "submitted_at"}),
                own("lumpsum", "order_no").withColumnsRenamed({"amount_text": "investment_amt", "day": "txn_day"}))
