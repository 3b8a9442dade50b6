"""Group near-copies of documents by SimHash fingerprints.

Two fingerprints that differ in at most four of 64 bits, cut into three
segments, have a segment that differs in at most one bit. So each fingerprint is
indexed under its exact segments and under segments with one bit left out; equal
keys give the candidates, which are verified on all bits. If no segment is equal,
two of the three must differ in exactly one bit, so the last segment needs no
variants.

Copies share a fingerprint and are one node. Fingerprints within two bits of each
other share a one-bit neighbour and are joined through it first, in an aggregation
that lists no pairs; the index then only links groups that are still apart, which
keeps the output small however many near-copies one document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table, saved
from .components import components

SHINGLE = 4
MAX_BITS = 4
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The majority bits of the XXH64 hashes of all word shingles, as a signed
    64-bit integer; 0 for text without words. As bytes, text is split at ASCII
    blanks only and only A-Z are lower-cased."""
    raw = text.encode().lower().split()
    if not raw:
        return 0
    joined = b" ".join(raw)
    stops = np.cumsum([len(w) + 1 for w in raw]) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    n = max(1, len(raw) - shingle + 1)
    stops = stops[-n:] if len(raw) >= shingle else stops[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(),
                                                                  stops.tolist())), "<u8", n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # a long text is counted in blocks
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE, text_col: str = "text"
                      ) -> DataFrame:
    """``docs`` with ``fingerprint``, a 64-bit integer, replacing any input column
    of that name. Null, empty and blank text has fingerprint 0."""
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    compute = F.pandas_udf(of, "long")
    return docs.withColumn("fingerprint", compute(F.coalesce(F.col(text_col), F.lit(""))))


def spread(prints: DataFrame) -> DataFrame:
    """``prints`` over as many tasks as a shuffle has. They are few bytes in few files,
    but each is about to become dozens of rows."""
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return prints.repartition(tasks, "print")


def links_through_neighbours(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints at most two bits apart: each one is
    linked to the smallest fingerprint around every value one bit from it."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    # Counting centres and joining them back both use this one shuffle.
    around = spread(prints).select("print", F.explode(F.transform(
        flips, lambda f: F.col("print").bitwiseXOR(f))).alias("centre")).repartition("centre")
    # Only a centre with several fingerprints around it links anything.
    hubs = (around.groupBy("centre").agg(F.min("print").alias("a"), F.max("print").alias("b"),
                                         F.count(F.lit(1)).alias("n")).where("n > 1"))
    few = hubs.where("n = 2").select("a", "b")
    # Spark's size estimates leave out what explode adds, so it must be told not to
    # broadcast these rows.
    many = (around.hint("merge").join(hubs.where("n > 2").select("centre", "a"), "centre")
            .select("a", F.col("print").alias("b")))
    return few.union(many).where("a != b")


def links_through_segments(prints: DataFrame, max_bits: int) -> DataFrame:
    """Verified links between fingerprints of different groups."""
    exact = [F.struct(F.lit(s).alias("part"), _masked(mask).alias("value"), F.lit(False).alias("bit"))
             for s, mask in enumerate(_masks())]
    variants = [F.struct(F.lit(64 * (s + 1) + i).alias("part"), _masked(mask & ~(1 << i)).alias("value"),
                         (_masked(1 << i) != 0).alias("bit"))
                for s, mask in list(enumerate(_masks()))[:-1] for i in range(64) if mask >> i & 1]
    keyed = spread(prints).select("print", "grp", F.explode(F.array(*exact, *variants)).alias("k")).select(
        "print", "grp", "k.*")
    a, b = keyed.alias("a").hint("merge"), keyed.alias("b")
    # A variant's two sides differ in the bit left out; equal bits are the exact
    # segment's case. So a pair appears at most once per segment.
    side = F.when(F.col("a.part") < len(SEGMENTS), F.col("a.print") < F.col("b.print")).otherwise(
        ~F.col("a.bit") & F.col("b.bit"))
    near = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= max_bits
    return (a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.value") == F.col("b.value"))
                   & side & near & (F.col("a.grp") != F.col("b.grp")))
            .select(F.col("a.grp").alias("a"), F.col("b.grp").alias("b")))


def group_near_copies(marked: DataFrame, max_bits: int = MAX_BITS, id_col: str = "doc_id"
                      ) -> DataFrame:
    """Rows of :func:`with_fingerprints` with ``component_id``: the smallest id of
    the documents reachable by links of at most ``max_bits`` differing bits (2 to
    4), and ``group_id``, which tells all groups apart. They replace input columns of
    these names.

    Equal fingerprints are always linked, so repeated rows and texts without words
    each fall into one group. A row without an id belongs to its group but never
    names it: a group of such rows only has a null ``component_id``. ``marked`` is
    read several times and should be a written table.
    """
    if not 2 <= max_bits <= 4:
        raise ValueError("three segments with one free bit cover 2 to 4 differing bits")
    prints = saved(marked.groupBy(F.col("fingerprint").alias("print"))
                   .agg(F.min(id_col).alias("first")), "fingerprints")
    close = components(links_through_neighbours(prints.select("print")))
    grouped = saved(prints.join(close.withColumnRenamed("node", "print"), "print", "left")
                    .select("print", "first", F.coalesce("component", "print").alias("grp")), "groups")
    wide = components(links_through_segments(grouped, max_bits))
    grouped = (grouped.join(wide.withColumnRenamed("node", "grp"), "grp", "left")
               .select("print", "first", F.coalesce("component", "grp").alias("grp")))
    names = grouped.groupBy("grp").agg(F.min("first").alias("component_id"))
    added = ["component_id", "group_id"]
    named = grouped.join(names, "grp").select(F.col("print").alias("fingerprint"), "component_id",
                                              F.col("grp").alias("group_id"))
    return marked.drop(*added).join(named, "fingerprint").select(
        *[c for c in marked.columns if c not in added], *added)


def near_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: its fingerprint in hexadecimal and the
    smallest doc_id among its near-copies."""
    marked = with_fingerprints(corpus_table(spark, root, "documents").select("doc_id", "text"))
    groups = group_near_copies(saved(marked.select("doc_id", "fingerprint"), "marked"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def _masks() -> list[int]:
    return [((1 << width) - 1) << start for start, width in SEGMENTS]


def _masked(mask: int) -> Column:
    return F.col("print").bitwiseAND(F.lit(_signed(mask)))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
