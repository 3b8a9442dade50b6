"""Reject low-quality and abusive documents with a weakly supervised classifier.

Heuristic labellers and, where there are any, reviewers' labels vote on each
document. Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeller is, and the resulting probabilities are the training labels
of a linear scorer over hashed parts of words. The scorer generalises beyond what
the labellers see, such as abuse in languages that no word list covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table, fingerprints, saved

# Common English insults, matched as whole lower-case words.
INSULTS = frozenset({"clown", "disgusting", "idiot", "loser", "moron", "pathetic",
                     "scum", "stupid", "trash", "worthless"})
NOISE = re.compile(r"[#$%&*!]{2,}")
DIMENSIONS = 1 << 18
PREFIXES = (3, 5)
LABELLERS = 6  # the five of votes() and the reviewers
ABSTAIN = 2
MAX_ROWS = 12_000


def votes(text: str) -> int:
    """One binary digit per heuristic, 1 to reject: noise characters, table
    residue, shouting, stuttering, insults."""
    words = text.split()
    n = max(1, len(words))
    found = (len(NOISE.findall(text)) > 0.2 * n,
             words.count("|") > 0.1 * n,
             sum(map(str.isupper, words)) > 0.5 * n,
             sum(map(eq, words, words[1:])) > 0.2 * n,
             not INSULTS.isdisjoint(w.strip(".,;:!?#$%&*").lower() for w in set(words)))
    return sum(v << i for i, v in enumerate(found))


def posteriors(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """The probability that a document with a vote pattern is bad.

    ``counts`` maps patterns (``votes`` + 32 x the reviewers' vote, 2 where they
    abstain) to numbers of documents. Labellers are taken to err independently. The
    first guess trusts every rejection. Virtual votes keep rates off 0 and 1: one for each
    heuristic, and as many as they gave for reviewers, who are taken to be right in 95 of
    100 cases unless the other labellers speak against them.
    """
    patterns = np.array(sorted(counts), dtype=np.int64)
    n = np.array([counts[p] for p in patterns.tolist()], dtype=float)
    vote = np.stack([patterns >> i & 1 for i in range(LABELLERS - 1)] + [patterns >> 5], axis=1)
    bad = np.where((vote == 1).any(axis=1), 0.9, 0.1)
    for _ in range(rounds):
        odds = np.log((n @ bad + 1) / (n @ (1 - bad) + 1)) * np.ones(len(n))
        for j in range(LABELLERS):
            spoke = vote[:, j] != ABSTAIN
            expected, weight = ((0.5, 0.01), 1) if j < LABELLERS - 1 else ((0.95, 0.05), n @ spoke + 1)
            rate = [(n * c * spoke @ (vote[:, j] == 1) + prior * weight) / (n * c @ spoke + weight)
                    for c, prior in zip((bad, 1 - bad), expected)]
            odds += np.where(spoke, np.where(vote[:, j] == 1, np.log(rate[0] / rate[1]),
                                             np.log((1 - rate[0]) / (1 - rate[1]))), 0)
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns.tolist(), bad.tolist()))


def word_features(word: str) -> list[int]:
    """Hashed parts of a word: itself, its beginnings, and its case and symbols."""
    core = word.strip(".,;:!?#$%&*").lower()
    parts = ["w" + core, *("p" + core[:k] for k in PREFIXES if len(core) > k)]
    if not word.isalpha():
        parts.append("s" + "".join(sorted({c for c in word if not c.isalnum()})))
    if len(word) > 1 and word.isupper():
        parts.append("upper")
    return [crc32(p.encode()) % DIMENSIONS for p in parts]


def text_features(text: str) -> list[int]:
    """Hashed features of the whole text, besides those of its words."""
    words = text.split()
    repeats = sum(map(eq, words, words[1:])) / max(1, len(words))
    return [crc32(f"repeats{min(9, int(10 * repeats))}".encode()) % DIMENSIONS]


def fit_scorer(features: list[np.ndarray], bad: np.ndarray, rounds: int = 150, decay: float = 1e-4
               ) -> tuple[dict[int, float], float]:
    """Logistic regression on the presence of features, each scaled by the log
    ratio of its rates in bad and good documents, so few examples suffice. Returns
    the weights and the intercept; with one class only, nothing is rejected."""
    if not len(bad) or bad.min() >= 0.5 or bad.max() < 0.5:
        return {}, -1.0
    in_bad, seen = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    for own, share in zip(features, bad):
        in_bad[own] += share
        seen[own] += 1
    scale = (np.log((in_bad + 1) / (bad.sum() + 2))
             - np.log((seen - in_bad + 1) / ((1 - bad).sum() + 2)))
    telling = (np.abs(scale) > 1) & (seen >= 5)
    used = [own[telling[own]] for own in features]
    row, column = np.repeat(np.arange(len(used)), [len(own) for own in used]), np.concatenate(used)
    weight, squares = np.zeros(DIMENSIONS), np.full(DIMENSIONS, 1e-6)
    intercept, square = -2.0, 1e-6
    for _ in range(rounds):
        score = np.bincount(row, (weight * scale)[column], len(bad)) + intercept
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - bad
        slope = scale * np.bincount(column, error[row], DIMENSIONS) / len(bad) + decay * weight
        squares += slope ** 2
        square += error.mean() ** 2
        weight -= 0.3 * slope / np.sqrt(squares)
        intercept -= 0.3 * error.mean() / np.sqrt(square)
    final = np.where(telling, weight * scale, 0)
    used = np.nonzero(final)[0]
    return dict(zip(used.tolist(), final[used].tolist())), float(intercept)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, id_col: str = "doc_id",
          text_col: str = "text") -> tuple[dict[int, float], float]:
    """Fit the scorer. Vote patterns are counted over all documents; the linear
    model is fitted on at most ``max_rows`` different ones of those that a reviewer judged or
    a heuristic rejects, chosen by a hash.

    ``labels`` holds ``doc_id``, ``quality`` (0 is bad) and ``toxic`` (1 is bad); of
    several labels for a document the worst counts, and nulls are no label.
    """
    judged = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(
        F.coalesce("quality", "toxic").isNotNull(), 0)
    reviews = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(judged).alias("review"))
    r1, r2 = fingerprints(F.col(id_col), F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        r1.alias("r1"), r2.alias("r2"))
    # The labels meet the votes, not the texts.
    voted = saved(texts.select("id", "r1", "r2", _votes_of(F.col("text")).alias("votes")), "votes")
    pattern = F.col("votes") + 32 * F.coalesce("review", F.lit(ABSTAIN))
    rows = saved(voted.join(reviews, "id", "left").select("r1", "r2", pattern.alias("pattern")), "patterns")
    counts = {r["pattern"]: r["count"] for r in rows.groupBy("pattern").count().collect()}
    chosen = saved(rows.where(F.col("pattern") != 32 * ABSTAIN).groupBy("r1", "r2").agg(F.min("pattern").alias("pattern"))
                   .orderBy(F.xxhash64("r1", "r2"), "r1", "r2").limit(max_rows), "chosen")
    # At most ``max_rows`` short rows are broadcast, and as many features come back.
    sample = (texts.join(F.broadcast(chosen), ["r1", "r2"]).select("r1", "r2", "pattern", _features_of(F.col("text")).alias("features"))
              .groupBy("r1", "r2").agg(F.first("pattern").alias("pattern"), F.first("features").alias("features"))
              .select("pattern", "features").toPandas())
    bad = posteriors(counts)
    features = [np.frombuffer(own, np.int32) for own in sample["features"]]
    return fit_scorer(features, sample["pattern"].map(bad).to_numpy(dtype=float))


def _votes_of(text: Column) -> Column:
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(t) for t in texts], dtype="int32")
    return F.pandas_udf(of, "int")(text)


def _features_of(text: Column) -> Column:
    """Each text's features as packed 32-bit integers: a tenth of the memory that lists
    of numbers take on the driver."""
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(np.array([*chain.from_iterable(map(word_features, set(t.split()))),
                                              *text_features(t)], np.int32)).tobytes() for t in texts])
    return F.pandas_udf(of, "binary")(text)


def with_badness(docs: DataFrame, model: tuple[dict[int, float], float], text_col: str = "text"
                 ) -> DataFrame:
    """``docs`` with ``badness``, the log-odds that a document should be rejected,
    replacing any input column of that name. Null text is scored as empty."""
    weights, intercept = model

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[int, ...]] = {}

        def telling(word: str) -> tuple[int, ...]:
            if word not in known:
                if len(known) > 100_000:  # bounds the memory for rare words
                    known.clear()
                known[word] = tuple(f for f in word_features(word) if f in weights)
            return known[word]

        for texts in batches:
            yield pd.Series([intercept + sum(weights.get(f, 0.0) for f in {
                *chain.from_iterable(map(telling, set(t.split()))), *text_features(t)})
                for t in texts], dtype="float64")

    return docs.withColumn("badness", F.pandas_udf(score, "double")(
        F.coalesce(F.col(text_col), F.lit(""))))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: the log-odds that it is low-quality or
    abusive, and whether it is kept."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    model = train(docs, corpus_table(spark, root, "labels"))
    return with_badness(docs, model).select("doc_id", "badness", (F.col("badness") <= 0).alias("kept"))
