"""Readers for the landed report tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Naive
timestamps are read as Spark ``TIMESTAMP`` in the session's UTC clock, and
only the columns a job selects are scanned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_NAMES = ("accounts", "client_master", "sip_registrations", "lumpsum_txns", "report_files")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table, with wall-clock timestamps typed as ``TIMESTAMP``."""
    df = spark.read.parquet(table_path(root, name))
    return as_timestamps(df)


def as_timestamps(df: DataFrame) -> DataFrame:
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


class Tables:
    """Lazy handles on the tables under one root folder; each table is read
    (listed and its schema taken) once per handle."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]
