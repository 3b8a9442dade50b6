"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import table_path

BLANKS = " \t\n\x0b\x0c\r"


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of a few megabytes. Counted in rows, as by default,
    a batch of long texts can take most of an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(table_path(root, name))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Text that is all ASCII takes the fast
    built-in; ``lower`` would also change letters such as É."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def fingerprints(*values: Column) -> list[Column]:
    """Two independently seeded 64-bit hashes: together a 128-bit key, which
    stays free of collisions where one 64-bit hash over billions of rows does
    not."""
    return [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read
    it back: later steps neither recompute it nor depend on the executors that
    made it."""
    limit_batches(df.sparkSession)
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
