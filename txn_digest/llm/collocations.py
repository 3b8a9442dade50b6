"""Find the phrases whose words keep each other's company, by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, over and over. Counting begins
with single words. As soon as both of a phrase's parts (without its last and without its
first word) have been seen often enough, the phrase is counted too, from the next shard
on, until every shard has passed once. So lengths overlap, and long phrases cost nothing
until their parts are frequent.

Scans count 32-bit keys, packed by blocks that Spark gathers and merges. Which keys are
frequent, and since which scan, fits into arrays of a fixed size, which each scan takes
along. Where keys or places in the arrays collide, more phrases are counted than needed,
never fewer. A last scan counts the text of the frequent ones, so the results are exact.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from .common import corpus_table, limit_batches, saved

SHARDS = 4
BLOCK_BYTES = 4 << 20  # of text for each block of keys
PLACES = 24  # as a power of two: in the arrays of frequent phrases
NEVER = 255
HELD_TOKENS = 2_000_000  # that a task gathers before it counts them
STOPS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
ODD = np.uint64(0x9E3779B97F4A7C15)
STATE = "size int, block long, keys binary, counts binary, since binary"


def tokens(text: str) -> list[bytes]:
    """Words between spaces and tabs with A-Z lower-cased, and a full stop for each of
    ``.,;:!?`` and line ends, which no phrase crosses."""
    return text.encode().lower().translate(STOPS).replace(b".", b" . ").split()


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(32)) * ODD
    return keys ^ keys >> np.uint64(29)


def phrase_keys(words: list[bytes], lang: np.ndarray, longest: int) -> list[np.ndarray]:
    """64-bit keys of the phrases of 1 to ``longest`` words at each place; 0 where a full
    stop is in the way."""
    own = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    stop = own == np.uint64(xxhash.xxh64_intdigest(b"."))
    own = mixed(own ^ lang) | np.uint64(1)
    own[stop] = 0
    keys = [own]
    for size in range(2, longest + 1):
        before, last = keys[-1][:-1], own[size - 1:]
        joined = mixed(before * ODD + last) | np.uint64(1)
        joined[(before == 0) | (last == 0)] = 0
        keys.append(joined)
    return keys


def place(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - PLACES)).astype(np.int64)


def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[bytes], np.ndarray, list[str]]]:
    """Tokens of many texts, the language key of each token, and the languages."""
    words: list[bytes] = []
    langs: list[tuple[str, int]] = []

    def joined() -> tuple[list[bytes], np.ndarray, list[str]]:
        names, sizes = zip(*langs)
        keys = np.array([xxhash.xxh64_intdigest(n) for n in names], np.uint64)
        return words, np.repeat(keys, sizes), np.repeat(np.array(names, object), sizes)

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            own = tokens(text)
            own.append(b".")
            words += own
            langs.append((lang, len(own)))
            if len(words) > HELD_TOKENS:
                yield joined()
                words, langs = [], []
    if words:
        yield joined()


class Places:
    """For each length and place, the scan from which its phrases are frequent. Most never
    are, so the arrays travel compressed."""

    def __init__(self, longest: int):
        self.since = np.full((longest, 1 << PLACES), NEVER, np.uint8)

    def __getstate__(self) -> tuple[bytes, tuple[int, ...]]:
        return zlib.compress(self.since, 1), self.since.shape

    def __setstate__(self, state: tuple[bytes, tuple[int, ...]]) -> None:
        self.since = np.frombuffer(zlib.decompress(state[0]), np.uint8).reshape(state[1])


def count_active(step: int, shards: int, longest: int, bits: int, frequent: Broadcast) -> Callable:
    """Counts of the phrases of a shard whose turn it is, packed by block."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, lang, _ in gathered(batches):
            keys = phrase_keys(words, lang, longest)
            for size, own in enumerate(keys, 1):
                begun = np.zeros(len(own), np.uint8)
                if size > 1:
                    parts = frequent.value.since[size - 2][place(keys[size - 2])]
                    begun = np.maximum(parts[:-1], parts[1:])
                active = (own > 0) & (begun <= step) & (step < begun.astype(int) + shards)
                if active.any():
                    yield packed(size, own[active], begun[active], bits)

    return count


def packed(size: int, keys: np.ndarray, begun: np.ndarray, bits: int) -> pd.DataFrame:
    keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
    block = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
    short = (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
    cuts = np.flatnonzero(np.diff(block.astype(np.int64), prepend=-1))
    split = lambda values: [v.tobytes() for v in np.split(values, cuts[1:])]
    return pd.DataFrame({"size": size, "block": block[cuts].astype(np.int64), "keys": split(short),
                         "counts": split(counts.astype(np.int64)), "since": split(begun[first])})


def merge_counts(step: int, shards: int, least: int, bits: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Adds up a block's counts. Phrases that have met every shard are let go; ``found`` has the
    places of those seen ``least`` times."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        keys, at = np.unique(np.frombuffer(b"".join(rows["keys"]), np.uint32), return_inverse=True)
        counts = np.bincount(at, np.frombuffer(b"".join(rows["counts"]), np.int64), len(keys)).astype(np.int64)
        since = np.zeros(len(keys), np.uint8)
        np.maximum.at(since, at, np.frombuffer(b"".join(rows["since"]), np.uint8))
        block = int(rows["block"].iloc[0])
        often = keys[counts >= least].astype(np.int64)
        found = np.unique((block << (PLACES - bits)) + (often >> (32 - PLACES + bits)))
        left = since.astype(int) + shards > step + 1
        return pd.DataFrame({"size": rows["size"].iloc[:1].to_numpy(), "block": [block], "keys": [keys[left].tobytes()],
                             "counts": [counts[left].tobytes()], "since": [since[left].tobytes()],
                             "found": [found.astype(np.int32).tobytes()]})

    return merge


def frequent_places(shard: Callable[[int], DataFrame], shards: int, least: int, longest: int, bits: int) -> Places:
    """Scans the shards until every phrase that was worth counting has met all of them."""
    frequent = Places(longest)
    state, step, last = None, 0, shards
    while step < last:
        part = shard(step % shards)
        known = part.sparkSession.sparkContext.broadcast(frequent)
        counts = part.mapInPandas(count_active(step, shards, longest, bits, known), STATE)
        counts = counts if state is None else state.drop("found").union(counts)
        state = saved(counts.groupBy("size", "block").applyInPandas(
            merge_counts(step, shards, least, bits), STATE + ", found binary"), "phrase-counts")
        known.destroy()
        step += 1
        for row in state.where(F.octet_length("found") > 0).select("size", "found").toLocalIterator():
            at = np.frombuffer(row["found"], np.int32)
            at = at[frequent.since[row["size"] - 1, at] == NEVER]
            frequent.since[row["size"] - 1, at] = step
            if len(at) and row["size"] < longest:
                last = max(last, step + shards)
    return frequent


def count_phrases(frequent: Broadcast, longest: int) -> Callable:
    """Exact counts of the phrases in frequent places, and of all words as a null phrase."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, lang, names in gathered(batches):
            keys = phrase_keys(words, lang, longest)
            listed = np.array(words, object)
            for name in set(names):
                own = names == name
                found: Counter[bytes] = Counter()
                for size, key in enumerate(keys, 1):
                    at = np.flatnonzero(own[:len(key)] & (key > 0) & (frequent.value.since[size - 1][place(key)] != NEVER))
                    parts = [listed[at + i].tolist() for i in range(size)]
                    found.update(parts[0] if size == 1 else map(b" ".join, zip(*parts)))
                yield pd.DataFrame({"lang": name, "phrase": [p.decode() for p in found] + [None],
                                    "n": [*found.values(), int((own & (keys[0] > 0)).sum())]})

    return count


def phrase_counts(docs: DataFrame, least: int, longest: int = 3, shards: int = SHARDS, lang_col: str = "lang",
                  text_col: str = "text") -> DataFrame:
    """``(lang, phrase, n)`` for all phrases of up to ``longest`` words that occur
    ``least`` times in a language, and all its words under a null phrase."""
    spark = docs.sparkSession
    limit_batches(spark)
    path = fresh_dir(spark, "shards")
    (docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                 F.pmod(F.monotonically_increasing_id(), F.lit(shards)).alias("shard"))
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))
    texts = spark.read.schema("lang string, text string, shard long").parquet(path)
    size = texts.agg(F.sum(F.octet_length("text")).cast("long")).first()[0] or 0
    bits = min(PLACES, math.ceil(math.log2(1 + size / BLOCK_BYTES)))
    frequent = frequent_places(lambda i: texts.where(F.col("shard") == i).select("lang", "text"),
                               shards, least, longest, bits)
    counts = texts.select("lang", "text").mapInPandas(
        count_phrases(spark.sparkContext.broadcast(frequent), longest), "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())


def find_collocations(docs: DataFrame, least: int = 10, longest: int = 3, covered: int = 50, top: int = 2000,
                      lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much more often
    their parts meet than chance has it.

    A phrase seen ``a`` times is cut where its parts, seen ``l`` and ``r`` times, speak
    least for it; its ``score`` is a million times a * a / (l * r), rounded down. Phrases
    seen fewer than ``least`` times are left out, as are those inside a longer phrase that
    makes up ``covered`` percent of their occurrences. Null text is empty, a null language
    is ``und``, repeated rows count each time. ``n`` is the language's number of words.
    """
    counts = saved(phrase_counts(docs, least, longest, lang_col=lang_col, text_col=text_col), "phrases")
    known = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    phrases = known.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = (phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
                    part(F.col("k") + 1, F.size("words")).alias("rest")))
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = {c: f"cast({c} as decimal(16,0))" for c in ("a", "l", "r")}
    score = F.expr(f"(cast(1000000 as decimal(7,0)) * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inner = F.flatten(F.transform(sizes, lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: part(start, size))))
    longer = (phrases.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    total = counts.where("phrase is null").select("lang", F.col("n").alias("total"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    return find_collocations(corpus_table(spark, root, "documents").select("lang", "text"))
