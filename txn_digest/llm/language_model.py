"""Score texts with an n-gram language model held in a log-frequency Bloom filter.

A gram seen ``c`` times enters the filter once for each of its ``1 + floor(log2 c)``
levels, so the filter holds counts to within a factor of two at about a byte a gram.
Probing a gram level by level until one is missing gives its count back. A word's
probability blends the counts of longer and shorter histories; how far the longer ones
are trusted is chosen on the texts that the model has not seen.

The filter grows with the corpus. It consists of blocks that are filled where Spark has
gathered their grams, and it is broadcast in segments of a bounded number of blocks, each
in a pass of its own over the texts.

The exact counts of single words, for the plain score beside the model's, are broadcast
only for frequent words, of which there can be no more than :data:`FREQUENT`. The others
are looked up in a join, which so has no frequent key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table, saved

ORDER = 2
HASHES, BITS = 5, 8  # probes and bits for each level of a gram
BLOCK_BYTES = 4 << 20  # of text for each block of the filter
SEGMENT_BLOCKS = 1024
FREQUENT = 1 << 20
HELD_GRAMS = 4_000_000  # that a task gathers before it hands them on
TRUST = (1.0, 10.0, 100.0, 1000.0, 10_000.0)  # weights of the shorter history to choose from
START, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
ODD = np.uint64(0xBF58476D1CE4E5B9)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Keys whose every bit depends on all bits of the input."""
    keys = (keys ^ keys >> np.uint64(31)) * ODD
    return (keys ^ keys >> np.uint64(29)) * START


def gram_keys(text: str, order: int) -> list[np.ndarray]:
    """64-bit keys of all grams of 1 to ``order`` tokens. The tokens are a start mark, the
    words between ASCII blanks with A-Z lower-cased, and an end mark."""
    words = text.encode().lower().split()
    tokens = np.empty(len(words) + 2, np.uint64)
    tokens[0], tokens[-1] = START, END
    tokens[1:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    keys = [tokens]
    for size in range(2, order + 1):
        keys.append(mixed(keys[-1][:-1] * ODD + tokens[size - 1:]))
    return keys


def level_keys(keys: np.ndarray, level: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own = mixed(keys + np.asarray(level, np.uint64) * END)
    return own, mixed(own) | np.uint64(1)


def total_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


def count_grams(texts: DataFrame, order: int, blocks: int) -> DataFrame:
    """``(block, single, keys, counts)``: the grams of ``texts(text)`` packed by the block
    that they belong to, words and end marks apart from the rest."""
    def packed(single: bool, held: list[np.ndarray]) -> pd.DataFrame:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        block = (keys % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        keys, counts, block = keys[order], counts[order].astype(np.int64), block[order]
        cuts = np.flatnonzero(np.diff(block, prepend=-1))
        return pd.DataFrame({"block": block[cuts], "single": single,
                             "keys": [k.tobytes() for k in np.split(keys, cuts[1:])],
                             "counts": [c.tobytes() for c in np.split(counts, cuts[1:])]})

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bool, list[np.ndarray]] = {True: [], False: []}
        size = 0
        for batch in batches:
            for text in batch["text"]:
                tokens, *longer = gram_keys(text, order)
                held[True].append(tokens[1:])
                held[False] += [tokens[:1], *longer]
                size += len(tokens) * order
                if size > HELD_GRAMS:
                    yield from (packed(single, own) for single, own in held.items())
                    held, size = {True: [], False: []}, 0
        if size:
            yield from (packed(single, own) for single, own in held.items())

    return texts.mapInPandas(gather, "block long, single boolean, keys binary, counts binary")


def fill_block(rows: pd.DataFrame) -> pd.DataFrame:
    """One block of the filter with the exact counts of its words."""
    parts = []
    for single in (True, False):
        own = rows[rows["single"] == single]
        parts.append(total_counts(np.frombuffer(b"".join(own["keys"]), np.uint64),
                                  np.frombuffer(b"".join(own["counts"]), np.int64)))
    keys, counts = (np.concatenate(p) for p in zip(*parts))
    levels = np.frexp(counts.astype(float))[1]
    bits = np.zeros(-(-int(levels.sum()) * BITS // 8) * 8, bool)
    for level in range(1, int(levels.max()) + 1):
        at, step = level_keys(keys[levels >= level], level)
        for _ in range(HASHES):
            bits[at % np.uint64(len(bits))] = True
            at = at + step
    words, n = parts[0]
    return pd.DataFrame({"block": rows["block"].iloc[:1].to_numpy(), "bits": [np.packbits(bits).tobytes()],
                         "words": [words.tobytes()], "n": [n.tobytes()], "n_words": [len(words)],
                         "n_tokens": [int(n.sum())]})


class Segment:
    """Some consecutive blocks of the filter, in one array."""

    def __init__(self, first: int, blocks: int, rows: list):
        self.first, self.blocks = first, blocks
        self.size = np.zeros(min(SEGMENT_BLOCKS, blocks - first), np.uint64)
        for r in rows:
            self.size[r["block"] - first] = 8 * len(r["bits"])
        self.start = np.cumsum(self.size) - self.size
        self.bits = np.frombuffer(b"".join(r["bits"] for r in sorted(rows, key=lambda r: r["block"])), np.uint8)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The number of levels found for each key; 0 for those of other segments."""
        found = np.zeros(len(keys), np.uint8)
        block = (keys % np.uint64(self.blocks)).astype(np.int64) - self.first
        left = np.flatnonzero((block >= 0) & (block < len(self.size)))
        left = left[self.size[block[left]] > 0]
        level = 1
        while len(left):
            start, size = self.start[block[left]], self.size[block[left]]
            at, step = level_keys(keys[left], level)
            there = np.ones(len(left), bool)
            for _ in range(HASHES):
                bit = start + at % size
                there &= (self.bits[bit >> np.uint64(3)] >> (np.uint64(7) - bit % np.uint64(8)).astype(np.uint8) & 1) > 0
                at = at + step
            left = left[there]
            found[left] = level
            level += 1
        return found


def text_levels(segment: Segment, order: int, texts: pd.Series, before: pd.Series) -> list[np.ndarray]:
    """One byte for each gram of a text: what earlier segments gave, or else this one."""
    keys = [np.concatenate(gram_keys(text, order)) for text in texts]
    # Texts share most of their frequent grams, which have the most levels to probe.
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    found = np.split(segment.levels(distinct)[at], np.cumsum([len(k) for k in keys[:-1]]))
    return [own if known is None else own | np.frombuffer(known, np.uint8) for own, known in zip(found, before)]


def levels_in(segment: Broadcast, order: int) -> Callable[[Column, Column], Column]:
    def probe(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, before in batches:
            yield pd.Series([own.tobytes() for own in text_levels(segment.value, order, texts, before)])

    return F.pandas_udf(probe, "binary")


def with_levels(rows: DataFrame, filled: DataFrame, order: int, blocks: int) -> tuple[DataFrame, Broadcast]:
    """``rows(text, ...)`` with ``levels``, those of the text's grams in all segments but the
    last, and the last segment. Whoever scores the texts looks it up in the same step: one
    more would need a second Python process for each task."""
    rows = rows.withColumn("levels", F.lit(None).cast("binary"))
    for first in range(0, blocks, SEGMENT_BLOCKS):
        part = filled.where(F.col("block").between(first, first + SEGMENT_BLOCKS - 1)).select("block", "bits")
        segment = rows.sparkSession.sparkContext.broadcast(Segment(first, blocks, part.collect()))
        if first + SEGMENT_BLOCKS < blocks:
            rows = saved(rows.withColumn("levels", levels_in(segment, order)("text", "levels")), "levels")
    return rows, segment


def log_probabilities(levels: np.ndarray, n_tokens: int, order: int, base: float) -> np.ndarray:
    """The log10 probability of a text of ``n_tokens`` tokens for each weight in
    :data:`TRUST`, from the levels of its grams. ``base`` is what added-one counts of
    single tokens are divided by."""
    count = np.where(levels > 0, 0.75 * np.exp2(levels.astype(float)) - 0.5, 0)
    shorter, rest = count[:n_tokens + 1], count[n_tokens + 1:]
    chance = np.tile((shorter[1:] + 1) / base, (len(TRUST), 1))
    trust = np.array(TRUST)[:, None]
    for size in range(2, order + 1):
        own, rest = np.split(rest, [max(0, n_tokens + 2 - size)])
        history = shorter[:len(own)]
        chance[:, size - 2:] = (np.minimum(own, history) + trust * chance[:, size - 2:]) / (history + trust)
        shorter = own
    return np.log10(chance).sum(axis=1)


def score_texts(docs: DataFrame, training: Column, order: int = ORDER, frequent: int = FREQUENT,
                text_col: str = "text") -> DataFrame:
    """``docs`` without their text, with the scores of a model learnt from the rows where
    ``training`` holds.

    Adds ``n_tokens`` (words and the end mark), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability from single words with one added
    to each count) and ``score`` (log10 probability by the model). Null text is empty: an
    end mark. Each repeated row is scored, and counts in training. Without training texts
    every token is unseen. Input columns with these names are replaced.
    """
    spark = docs.sparkSession
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    own = [F.col(c) for c in docs.columns if c not in (text_col, *added)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *own).alias("row"), F.coalesce(training, F.lit(False)).alias("seen"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text")).cast("long")).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    filled = saved(count_grams(rows.where("seen").select("text"), order, blocks).groupBy("block").applyInPandas(
        fill_block, "block long, bits binary, words binary, n binary, n_words long, n_tokens long"), "filter")
    totals = filled.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    train_tokens, vocabulary = totals
    base, least = float(train_tokens + vocabulary + 1), train_tokens // frequent

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words, n in zip(batch["words"], batch["n"]):
                yield pd.DataFrame({"word": np.frombuffer(words, np.int64), "n": np.frombuffer(n, np.int64)})

    words = filled.select("words", "n").mapInPandas(unpack, "word long, n long")
    common = words.where(F.col("n") > least).toPandas().sort_values("word")  # at most ``frequent`` rows
    table = spark.sparkContext.broadcast((common["word"].to_numpy(np.int64), np.log10(common["n"].to_numpy(float) + 1)))

    leveled, last = with_levels(rows, filled, order, blocks)

    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known, logs = table.value
        for texts, before in batches:
            found = []
            for text, own in zip(texts, text_levels(last.value, order, texts, before)):
                tokens = gram_keys(text, 1)[0][1:].view(np.int64)
                at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
                there = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
                rare, n = np.unique(tokens[~there], return_counts=True)
                found.append((len(tokens), int(there.sum()), float(logs[at[there]].sum()),
                              log_probabilities(own, len(tokens), order, base),
                              rare if least else rare[:0], n if least else n[:0]))
            yield pd.DataFrame(found, columns=["n_tokens", "n_known", "logs", "scores", "rare", "n"])

    kind = "n_tokens long, n_known long, logs double, scores array<double>, rare array<long>, n array<long>"
    scored = saved(leveled.withColumn("s", F.pandas_udf(score, kind)("text", "levels"))
                   .select("row", "seen", "s", F.monotonically_increasing_id().alias("at")), "scored")
    sums = scored.where(~F.col("seen")).agg(*[F.sum(F.col("s.scores")[i]) for i in range(len(TRUST))]).first()
    best = max(range(len(TRUST)), key=lambda i: (-np.inf if sums[i] is None else sums[i], i))

    rare = (scored.select("at", F.explode(F.arrays_zip("s.rare", "s.n")).alias("r"))
            .select("at", F.col("r.rare").alias("word"), F.col("r.n").alias("times")))
    rare = (rare.join(saved(words.where(F.col("n") <= least), "rare-words"), "word").groupBy("at").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    total = F.col("s.logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("s.n_tokens") * float(np.log10(base))
    return (scored.join(rare, "at", "left")
            .select("row.*", F.col("s.n_tokens").alias("n_tokens"),
                    (F.col("s.n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                    F.lit(train_tokens).cast("long").alias("train_tokens"), total.alias("base_score"),
                    F.col("s.scores")[best].alias("score")).drop("_"))


def is_held_out(id_col: str = "doc_id") -> Column:
    """One document in seven, chosen by its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: the log10 probability of its text under a model of
    the documents that are not held out, and under the words' own frequencies."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", is_held_out().alias("held_out"))
    scored = score_texts(docs, ~F.coalesce("held_out", F.lit(False)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
