"""Remove passages that occur more than once in a corpus, byte for byte.

A byte goes if a string of a given length covers it that also starts somewhere else.
Looking at every start would move the corpus hundreds of times over, so starts are
handled in runs. Each window is anchored at the smallest hash of the short grams in its
first part; equal windows have equal anchors, and consecutive windows with the same
anchor form a run. Four steps then narrow the search down, each by counting equal
keys:

1. the bytes that all windows of a run share: if they are unique, so are the windows;
2. the whole run: if it is repeated, all its windows are;
3. cells of a few windows, cut at fixed distances from the anchor, where a repeated
   passage begins or ends inside a run;
4. single windows, only where it does so inside a cell. A cell's windows share all but a
   few bytes, which the cell carries along, so the texts are not needed again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table, fingerprints, saved

LENGTH = 400
GRAM = 8
CELL = 16
RUN = "start int, stop int"


def runs_of_windows(text: bytes, length: int, shared: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts (first, last) and their anchors. The ``shared`` bytes from
    the anchor on lie in every window of the run."""
    windows, choices = len(text) - length + 1, length - shared + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 3
    places = windows + choices - 1
    keys = np.full(-(-places // choices) * choices, np.iinfo(np.uint64).max, np.uint64)
    for offset in range(min(GRAM, places)):
        count = -(-(places - offset) // GRAM)
        count = min(count, (len(text) - offset) // GRAM)
        keys[offset:offset + count * GRAM:GRAM] = np.frombuffer(text, "<u8", count, offset)
    keys[:places] = keys[:places] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32) << np.uint64(32)
    keys[:places] |= np.arange(places, dtype=np.uint64)  # the leftmost of equal grams wins
    blocks = keys.reshape(-1, choices)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = np.minimum(onward[:windows], upto[choices - 1:choices - 1 + windows])
    first = np.flatnonzero(np.diff(anchor, prepend=anchor[0] + np.uint64(1)))
    last = np.append(first[1:], windows) - 1
    return first, last, (anchor[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _over(docs: DataFrame, schema: str, rows: Callable[[bytes, list | None], Iterator[tuple]]) -> DataFrame:
    """``rows`` for each text, after its key; ``todo`` is passed on where there is one."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held: list[tuple] = []
            todo = batch["todo"] if "todo" in batch else [None] * len(batch)
            for r1, r2, text, own in zip(batch["r1"], batch["r2"], batch["text"], todo):
                held += [(r1, r2, *row) for row in rows(text.encode(), own)]
                if len(held) > 200_000:
                    yield pd.DataFrame(held, columns=["r1", "r2", *names])
                    held = []
            yield pd.DataFrame(held, columns=["r1", "r2", *names])

    return docs.mapInPandas(run, "r1 long, r2 long, " + schema)


def _halves(data: bytes) -> tuple[int, int]:
    digest = xxhash.xxh3_128_digest(data)
    return (int.from_bytes(digest[:8], signed=True), int.from_bytes(digest[8:], signed=True))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(r1, r2, spans)``: for each keyed text with repeated windows the byte ranges
    ``(start, stop)`` that they cover, in order, possibly overlapping."""
    shared = max(GRAM, length * 5 // 8)

    def runs(text: bytes, _) -> Iterator[tuple]:
        for first, last, at in zip(*(x.tolist() for x in runs_of_windows(text, length, shared))):
            yield (first, last, xxhash.xxh3_64_intdigest(text[at:at + shared]) - (1 << 63),
                   *_halves(text[first:last + length]))

    cell = min(CELL, length - shared + 1)

    def cells(text: bytes, todo: list) -> Iterator[tuple]:
        for run in todo:
            start, stop = run["start"], run["stop"]
            anchor = start + int(runs_of_windows(text[start:stop + length], length, shared)[2][0])
            for last in range(anchor - (anchor - stop) // cell * cell, start - 1, -cell):
                first = last - cell + 1  # of the whole cell, which the run may cut
                a, b = max(first, start), min(last, stop)
                yield (a, b, last, *_halves(text[last:first + length]),
                       text[a:last], text[first + length:b + length])

    found = saved(_over(docs, RUN + ", core long, h1 long, h2 long", runs), "runs")
    # Keys to join on are written first: Spark can then split a passage that very many
    # texts share, which it cannot beside an aggregation on the same key.
    shared_cores = saved(found.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core"), "cores")
    found = saved(found.join(shared_cores, "core"), "shared-runs")

    classes = saved(found.groupBy("h1", "h2", "core").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("r1", "r2", "start", "stop")).alias("one")), "classes")
    unclear = saved(classes.where("n = 1").select("core").distinct(), "unclear-cores")
    todo = saved(classes.join(unclear, "core").select("one.*").groupBy("r1", "r2").agg(
        F.collect_set(F.struct("start", "stop")).alias("todo")), "todo")
    parts = saved(_over(docs.join(todo, ["r1", "r2"]), RUN + ", last int, h1 long, h2 long, "
                        "before binary, after binary", cells), "cells")
    kind = ["h1", "h2", "before", "after"]
    kinds = saved(parts.groupBy(kind).agg(F.count(F.lit(1)).alias("n"), F.min(
        F.struct("r1", "r2", "start", "stop", "last")).alias("one")), "cell-kinds")
    unclear = saved(kinds.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
                    .where("kinds > 1 and least = 1").select("h1", "h2"), "unclear-cells")
    # What a window adds to the bytes that its cell shares: some before, the rest after.
    own = F.concat(F.expr("substring(before, at - start + 1, last - at)"),
                   F.expr(f"substring(after, 1, at - last + {cell - 1})"))
    windows = saved(kinds.join(unclear, ["h1", "h2"]).select(
        *kind, "one.*", F.explode(F.sequence("one.start", "one.stop")).alias("at"))
        .select("r1", "r2", "at", "h1", "h2", (F.col("last") - F.col("at")).alias("ahead"), own.alias("own")), "windows")
    window = ["h1", "h2", "ahead", "own"]
    twice = saved(windows.groupBy(window).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(window), "repeated")

    covered = (found.join(classes.where("n > 1").select("h1", "h2", "core"), ["h1", "h2", "core"])
               .select("r1", "r2", "start", "stop")
               .union(parts.join(kinds.where("n > 1").select(kind), kind).select("r1", "r2", "start", "stop"))
               .union(windows.join(twice, window).select("r1", "r2", "at", "at"))
               .withColumn("stop", F.col("stop") + length))
    return covered.groupBy("r1", "r2").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes that stay (a cut may split a character),
    ``n_bytes``, and ``removed``, the byte ranges ``(start, stop)`` taken out.

    Every occurrence of a repeated passage goes, the first one too, and rows that repeat
    a document count as repeats. Null text is empty. Input columns with these names are
    replaced.
    """
    r1, r2 = fingerprints(F.col(id_col), F.col(text_col))
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = repeated_spans(docs.select(r1.alias("r1"), r2.alias("r2"), text.alias("text")), length)

    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            data, gone, kept, at = text.encode(), [], [], 0
            for span in own if own is not None else ():
                if gone and span["start"] <= gone[-1][1]:
                    gone[-1][1] = max(gone[-1][1], span["stop"])
                else:
                    gone.append([span["start"], span["stop"]])
            for start, stop in gone:
                kept.append(data[at:start])
                at = stop
            rows.append((b"".join([*kept, data[at:]]), len(data), [(a, b) for a, b in gone]))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "removed"])

    cutter = F.pandas_udf(cut, "kept binary, n_bytes long, removed array<struct<start:int,stop:int>>")
    return (docs.withColumns({"_r1": r1, "_r2": r2})
            .join(spans.select(F.col("r1").alias("_r1"), F.col("r2").alias("_r2"),
                               F.col("spans").alias("_spans")), ["_r1", "_r2"], "left")
            .withColumn("_cut", cutter(text, F.col("_spans")))
            .withColumns({n: F.col("_cut")[n] for n in ("kept", "n_bytes", "removed")})
            .drop("_r1", "_r2", "_spans", "_cut"))


def repeats_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: its bytes, those inside repeated passages, the
    number of cuts, and the SHA-256 of what stays."""
    cut = remove_repeats(corpus_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
