"""Audit snapshots of joined rows, partitioned by account and run date.

A snapshot is written with dynamic partition overwrite, so rewriting a run
replaces that run's partitions only, and it is read back with its declared
schema: no column type is inferred again (client codes stay text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.runs import write_partitioned

SIP_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("ucc", T.StringType()),
    T.StructField("investor", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("scheme", T.StringType()),
    T.StructField("installment_amt", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("master_file", T.StringType()),
    T.StructField("master_row", T.LongType()),
    T.StructField("sip_file", T.StringType()),
    T.StructField("sip_row", T.LongType()),
])

LUMPSUM_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("ucc", T.StringType()),
    T.StructField("investor", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("report_investor", T.StringType()),
    T.StructField("scheme", T.StringType()),
    T.StructField("investment_amt", T.DecimalType(18, 2)),
    T.StructField("txn_date", T.DateType()),
    T.StructField("order_no", T.LongType()),
    T.StructField("master_file", T.StringType()),
    T.StructField("master_row", T.LongType()),
    T.StructField("txn_file", T.StringType()),
    T.StructField("txn_row", T.LongType()),
])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df``'s columns to a declared schema, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_snapshot(df: DataFrame, path: str, schema: T.StructType | None = None,
                   run_dates=()) -> None:
    """Write a snapshot, replacing the (account, run_date) partitions it holds and
    all that ``run_dates`` wrote before; with ``schema`` the columns are first cast to it, in its order."""
    write_partitioned(conform(df, schema) if schema is not None else df, path,
                      run_dates=run_dates)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None,
                  run_dates=None) -> DataFrame:
    """Read a snapshot back, with its declared schema when given (no type is
    inferred again, so text codes keep their leading zeros)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if run_dates is not None:
        df = df.where(F.col("run_date").isin(list(run_dates)))
    return df.select(*[f.name for f in schema.fields]) if schema is not None else df
