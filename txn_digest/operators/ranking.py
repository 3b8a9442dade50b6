"""Ranking within groups that may be very large.

``Window.partitionBy(group)`` sorts each group inside one task, so one large
account would be ranked by a single core. :func:`rank_within` instead
range-partitions the rows on ``(group, order)``, letting a large group span
many partitions, numbers rows by their position inside each partition, and
adds per-partition offsets taken from a small table of counts. Use it when
the groups are few and possibly huge (accounts); for many small groups a
plain window is as good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def rank_within(df: DataFrame, by: list[str], order: list[Column], name: str) -> DataFrame:
    """Gapless row numbers 1.. within each ``by`` group in ``order``.

    ``order`` must break all ties inside a group so that numbering is
    deterministic. The ordered rows are checkpointed to the shared folder,
    which fixes each row's partition and position for the two passes.
    """
    shared_dir(df.sparkSession)
    ordered = (df.orderBy(*[F.col(c).asc_nulls_first() for c in by], *order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    spans = ordered.groupBy("_part", *by).agg(F.min("_pos").alias("_first"),
                                              F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (partition, group) that meets it: at most partitions + groups rows.
    ranked = ordered.join(F.broadcast(spans), ["_part", *by], "inner")
    return ranked.select(*df.columns, (F.col("_pos") - F.col("_first") + 1 + F.col("_offset"))
                         .cast("long").alias(name))


def top_k_within(df: DataFrame, by: list[str], order: list[Column], k: int, name: str
                 ) -> DataFrame:
    """The first ``k`` rows of each group with their rank.

    Spark plans a ``row_number() <= k`` filter as a partial group limit before
    the shuffle, so at most ``k`` rows per group leave each map task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w).cast("long"))
            .where(F.col(name) <= k))
