"""Rank documents for queries with an index of strata of equally long documents.

A document's length enters its score through one whole number, the normaliser ``m``.
The index keeps documents with the same ``m`` together in blocks of bounded size, and in
each block a term's postings in order of its frequency ``tf``. So a block needs the share
of a score that depends on ``tf`` and ``m`` only once for each ``tf``, and the highest
``tf`` of each query term bounds all scores in the block. Tasks visit the blocks with the
highest bounds first and skip a query where a block cannot change its best documents.

Queries are sent to the index in packs of a bounded number of terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import corpus_table, saved

# Bytes of terms, A-Z lower-cased; a blank for every other ASCII character.
TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SLOPE = 75  # percent of the normaliser that follows a document's length
BLOCK_TERMS = 1 << 18
PACK_TERMS = 1 << 18
HELD_BLOCKS = 64  # that a task puts in order at a time
INDEX = "m long, docs {id}, terms array<string>, ends array<int>, tf array<int>, members array<int>"


def count_terms(texts: DataFrame) -> DataFrame:
    """``texts(id, text)`` as ``(id, n, terms, tf)``: the number of terms with repeats, and
    each term with its occurrences. Terms are runs of letters, digits and non-ASCII
    characters with A-Z lower-cased."""
    def count(batch: pa.Array) -> pa.Array:
        counts = [Counter(t.encode().translate(TERMS).split()) for t in batch.to_pylist()]
        ends = pa.array(np.cumsum([0, *map(len, counts)]), pa.int32())
        terms = pa.array(chain.from_iterable(counts), pa.binary()).cast(pa.string())
        tf = pa.array(chain.from_iterable(c.values() for c in counts), pa.int32())
        return pa.StructArray.from_arrays([pa.array([c.total() for c in counts], pa.int64()), pa.ListArray.from_arrays(
            ends, terms), pa.ListArray.from_arrays(ends, tf)], ["n", "terms", "tf"])

    counted = F.arrow_udf(count, "n long, terms array<string>, tf array<int>")
    return texts.select("id", counted(F.coalesce("text", F.lit(""))).alias("c")).select("id", "c.*").where("n > 0")


def stratum_block(rows: pa.Table) -> pa.Table:
    """The index row of some documents of one stratum: the postings of term ``i`` end at
    ``ends[i]``, in order of ``tf``; ``members`` are places in ``docs``."""
    rows = rows.combine_chunks().sort_by("id")
    lists = rows["terms"].combine_chunks()
    found = lists.flatten().dictionary_encode()
    code = found.indices.to_numpy()
    tf = rows["tf"].combine_chunks().flatten().to_numpy()
    members = np.repeat(np.arange(len(rows), dtype=np.int32), lists.value_lengths().to_numpy())
    order = np.lexsort((members, tf, code))
    ends = np.cumsum(np.bincount(code, minlength=len(found.dictionary)))
    one = lambda values, kind: pa.array([values], pa.list_(kind))
    return pa.table({"m": rows["m"][:1], "docs": pa.array([rows["id"].to_pylist()], pa.list_(rows["id"].type)),
                     "terms": one(found.dictionary, pa.string()), "ends": one(ends, pa.int32()),
                     "tf": one(tf[order], pa.int32()), "members": one(members[order], pa.int32())})


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """The written index of all documents with a term, and their number.

    Rows that repeat an id are documents of their own; those without an id count, but
    cannot be found.
    """
    counted = saved(count_terms(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "terms")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs:
        kind = docs.select(F.array(id_col)).schema[0].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], INDEX.format(id=kind)), 0
    longer = F.expr(f"({SLOPE} * n * {n_docs}L) div {n_terms}L")
    counted = counted.withColumn("m", 100 - SLOPE + longer)
    # Different lengths add up to at least half their number's square, so with a trillion
    # terms there are fewer than two million of them to broadcast.
    sizes = counted.groupBy("m").agg(F.ceil(F.sum("n") / BLOCK_TERMS).alias("blocks"))
    dealt = counted.join(F.broadcast(sizes), "m").withColumn(
        "block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("blocks")))
    kind = counted.select(F.array("id")).schema[0].dataType.simpleString()
    # Left to itself, Spark may keep all blocks of a stratum in one task.
    dealt = dealt.select("m", "block", "id", "terms", "tf").repartition("m", "block")
    return saved(dealt.groupBy("m", "block").applyInArrow(
        stratum_block, INDEX.format(id=kind)), "index"), n_docs


def term_weights(index: DataFrame, n_docs: int, terms: DataFrame) -> DataFrame:
    """``(term, weight)`` for those of the distinct ``terms(term)`` that occur: whole
    numbers, higher for rarer terms."""
    starts = F.concat(F.array(F.lit(0)), "ends")
    held = index.select(F.explode(F.arrays_zip("terms", F.zip_with("ends", starts, lambda a, b: a - b).alias("n"))).alias("t"))
    counts = held.select(F.col("t.terms").alias("term"), F.col("t.n").alias("n")).join(terms, "term")
    return (counts.groupBy("term").agg(F.sum("n").alias("df")).select("term", F.floor(
        1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight")).where("weight > 0"))


def impact(tf: np.ndarray, m: int) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class Pack:
    """Queries as one list of ``(query, term, factor)``: a term's weight times its
    occurrences in the query."""

    def __init__(self, queries: list[dict[str, int]]):
        places: dict[str, int] = {}
        self.term = np.array([places.setdefault(t, len(places)) for q in queries for t in q], np.int64)
        self.factor = np.array([f for q in queries for f in q.values()], np.int64)
        self.starts = np.cumsum([0, *map(len, queries)])
        self.terms = pa.array(places, pa.string())


class Block:
    """The part of an index row that a pack of queries needs."""

    def __init__(self, batch: pa.RecordBatch, row: int, pack: Pack):
        m, docs, terms, ends, tf, members = (batch.column(c)[row] for c in ("m", "docs", "terms", "ends", "tf", "members"))
        self.docs, self.members = docs.as_py(), members.values.to_numpy()
        held, ends, tf = pc.index_in(terms.values, pack.terms), ends.values.to_numpy(), tf.values.to_numpy()
        values, own = np.unique(tf, return_inverse=True)
        self.shares = impact(values.astype(np.int64), m.as_py())[own]
        at = np.flatnonzero(held.is_valid().to_numpy(zero_copy_only=False))
        term = held.drop_null().to_numpy()
        self.first, self.end = np.zeros((2, len(pack.terms)), np.int64)
        self.end[term], self.first[term] = ends[at], np.where(at > 0, ends[at - 1], 0)
        highest = np.zeros(len(pack.terms), np.int64)
        highest[term] = self.shares[ends[at] - 1]
        self.bounds = np.add.reduceat(pack.factor * highest[pack.term], pack.starts[:-1])

    def best(self, terms: np.ndarray, factors: np.ndarray, k: int, least: int) -> list[tuple[int, object]]:
        """Up to ``k`` documents of at least the score ``least``, as (-score, id)."""
        scores = np.zeros(len(self.docs), np.int64)
        first, end = self.first[terms], self.end[terms]
        there = end > first
        for a, b, factor in zip(first[there].tolist(), end[there].tolist(), factors[there].tolist()):
            scores[self.members[a:b]] += factor * self.shares[a:b]
        found = np.flatnonzero(scores >= least)
        found = [i for i in found[np.argsort(-scores[found], kind="stable")].tolist() if self.docs[i] is not None]
        return [(-int(scores[i]), self.docs[i]) for i in found[:k]]


def visit(pack: Pack, k: int) -> Callable:
    """The ``k`` best documents of a task's blocks for each query, as ``(query, score, doc)``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, object]]] = [[] for _ in pack.starts[1:]]
        kind, held = None, []

        def settle() -> None:
            bounds = np.array([b.bounds for b in held])
            for query, (a, b) in enumerate(zip(pack.starts, pack.starts[1:])):
                for at in np.argsort(-bounds[:, query], kind="stable").tolist():
                    least = -best[query][-1][0] if len(best[query]) == k else 1
                    if bounds[at, query] < least:
                        break
                    more = held[at].best(pack.term[a:b], pack.factor[a:b], k, least)
                    best[query] = sorted(best[query] + more)[:k]
            held.clear()

        for batch in batches:
            kind = batch.schema.field("docs").type.value_type
            for row in range(len(batch)):
                held.append(Block(batch, row, pack))
                if len(held) == HELD_BLOCKS:
                    settle()
        if held:
            settle()
        if kind is not None:
            rows = [(query, -score, doc) for query, own in enumerate(best) for score, doc in own]
            query, score, doc = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(score, pa.int64()), pa.array(
                doc, kind)], ["query", "score", "doc"])

    return search


def search(index: DataFrame, n_docs: int, queries: DataFrame, k: int = 10, id_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each row of ``queries``: its id, ``rank`` from 1,
    ``doc`` and ``score``; on equal scores the smaller id comes first.

    Null text and text without known terms find nothing. Queries that repeat an id are
    answered one by one, so their ranks repeat as well.
    """
    asked = saved(count_terms(queries.select(F.struct(id_col).alias("id"), F.col(text_col).alias("text")))
                  .withColumn("query", F.monotonically_increasing_id()), "queries")
    terms = asked.select(F.explode("terms").alias("term")).distinct()
    weights = saved(term_weights(index, n_docs, terms), "weights")
    known = (asked.select("id", "query", F.explode(F.arrays_zip("terms", "tf")).alias("t"))
             .select("id", "query", F.col("t.terms").alias("term"), F.col("t.tf").alias("times")).join(weights, "term")
             .groupBy("query").agg(F.first("id").alias("id"), F.collect_list(F.struct("term", "times", "weight")).alias("terms")))
    doc = index.schema["docs"].dataType.elementType.simpleString()
    found = []
    for pack in packs(saved(known, "packs")):
        own = Pack([{t["term"]: t["times"] * t["weight"] for t in r["terms"]} for r in pack])
        names = index.sparkSession.createDataFrame(
            [(i, r["id"][0]) for i, r in enumerate(pack)], "query long, id " + asked.schema["id"].dataType[0].dataType.simpleString())
        best = index.mapInArrow(visit(own, k), f"query long, score long, doc {doc}")
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc")
        found.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(names, "query"))
    if not found:
        found = [known.select("id", "query").where("false").select(
            "query", F.lit(0).cast("long").alias("score"), F.lit(None).cast(doc).alias("doc"), F.lit(0).alias("rank"), "id.*")
            .withColumnRenamed(id_col, "id")]
    all_found = found[0]
    for more in found[1:]:
        all_found = all_found.unionByName(more)
    return all_found.select(F.col("id").alias(id_col), "rank", "doc", "score")


def packs(queries: DataFrame) -> Iterator[list]:
    """Lists of queries with at most :data:`PACK_TERMS` terms together, or a single one."""
    pack, size = [], 0
    for row in queries.toLocalIterator():
        if pack and size + len(row["terms"]) > PACK_TERMS:
            yield pack
            pack, size = [], 0
        pack.append(row)
        size += len(row["terms"])
    if pack:
        yield pack


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten best of ``documents`` for each item of ``benchmark``."""
    index, n_docs = build_index(corpus_table(spark, root, "documents").select("doc_id", "text"))
    found = search(index, n_docs, corpus_table(spark, root, "benchmark"))
    return found.select("item_id", "rank", F.col("doc").alias("doc_id"), "score")
