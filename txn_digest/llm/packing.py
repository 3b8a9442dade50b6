"""Pack tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. Only the histogram of
piece lengths, at most one entry per length, is planned on the driver: lengths
are placed longest first, each into the sequences that are emptiest so far
(shortest pack first). The plan says which ranks of a length go to which
sequences, and pieces are joined to it by their rank among pieces of equal length.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import rank_within
from .common import corpus_table, saved

SIZE = 1024
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
PIECES = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids array<int>"


@lru_cache(maxsize=1)
def encoding(ranks: bytes, added: bytes) -> tiktoken.Encoding:
    """The tokenizer of a byte-pair rank file and the JSON file of the same vocabulary,
    which lists the added tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    special = {t["content"]: t["id"] for t in json.loads(added)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=special,
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def tokenize(docs: DataFrame, ranks_path: str, size: int = SIZE, end_id: int = 0,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids and a closing ``end_id``, cut every ``size`` ids:
    ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` (with the closing id), ``ids``, and ``ids_crc32``, the checksum of
    the ids as little-endian 32-bit integers.

    Null and empty text is the closing id alone. Repeated rows and rows without an
    id are tokenised like any other. Added tokens such as ``<|endoftext|>`` are single ids
    wherever the text has them. The rank file and the ``.json`` file beside it are read
    where the job is started.
    """
    with open(ranks_path, "rb") as file, open(os.path.splitext(ranks_path)[0] + ".json", "rb") as added:
        files = docs.sparkSession.sparkContext.broadcast((file.read(), added.read()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(*files.value)
        added = tokenizer.special_tokens_set

        def encode(text: str) -> list[int]:
            if any(token in text for token in added):
                return tokenizer.encode(text, allowed_special=added, disallowed_special=())
            return tokenizer.encode_ordinary(text)  # the same ids, sooner

        held: list[tuple[int | None, np.ndarray]] = []
        total = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], np.int32)
                held.append((doc_id, ids))
                total += len(ids)
                if total > 1 << 20:  # keeps a batch to a few megabytes of ids
                    yield _pieces(held, size)
                    held, total = [], 0
        if held:
            yield _pieces(held, size)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, PIECES)


def _pieces(docs: list[tuple[int | None, np.ndarray]], size: int) -> pa.RecordBatch:
    totals = np.array([len(ids) for _, ids in docs])
    counts = -(-totals // size)
    doc = np.repeat(np.arange(len(docs)), counts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * size
    length = np.minimum(totals[doc] - start, size)
    bounds = np.concatenate(([0], np.cumsum(length)))
    ids = np.concatenate([ids for _, ids in docs])
    sums = [zlib.crc32(ids[a:b].astype("<i4", copy=False)) for a, b in zip(bounds, bounds[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array([d for d, _ in docs], pa.int64()).take(pa.array(doc)),
         pa.array(start, pa.int64()), pa.array(length, pa.int64()),
         pa.array(totals[doc], pa.int64()), pa.array(sums, pa.int64()),
         pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))],
        names=["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"])


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first, last, sequence,
    offset)`` says that ranks ``first`` to ``last`` go to consecutive sequences from
    ``sequence`` on, each at ``offset``.

    Packs that are filled alike are planned as one run of sequences, so the plan
    depends on the number of lengths, not on the number of pieces.
    """
    plan = []
    packs: list[tuple[int, int, int]] = []  # (filled, first sequence, how many)
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 1, histogram[length]
        while left:
            if packs and packs[0][0] + length <= size:
                filled, sequence, many = heapq.heappop(packs)
                if many > left:
                    heapq.heappush(packs, (filled, sequence + left, many - left))
            else:
                filled, sequence, many = 0, opened, left
                opened += left
            placed = min(many, left)
            plan.append((length, rank, rank + placed - 1, sequence, filled))
            heapq.heappush(packs, (filled + length, sequence, placed))
            rank, left = rank + placed, left - placed
    return plan


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces`` with the sequence each lies in and its ``offset`` there.

    ``pieces`` needs a ``length`` of 1 to ``size`` and a unique ``piece_id``, and is
    read several times, so it should be a written table. Pieces of equal length are
    placed in the order of their ``piece_id``. Without pieces there are no sequences.
    """
    spark = pieces.sparkSession
    ranked = rank_within(pieces.select("piece_id", "length"), ["length"], [F.col("piece_id")], "rank")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(shortest_pack_first(histogram, size),
                                 "length long, first long, last long, sequence long, at long")
    # The plan's size is bound by the number of lengths.
    placed = (ranked.join(F.broadcast(plan), "length").where("rank between first and last")
              .select("piece_id", (F.col("sequence") + F.col("rank") - F.col("first"))
                      .alias("sequence_id"), F.col("at").alias("offset")))
    return pieces.join(placed, "piece_id")


def pack_documents(docs: DataFrame, ranks_path: str, size: int = SIZE) -> DataFrame:
    """Tokenise, cut and pack documents: the columns of :func:`tokenize` with
    ``sequence_id`` and ``offset``."""
    pieces = tokenize(docs, ranks_path, size).withColumn("piece_id", F.monotonically_increasing_id())
    return pack(saved(pieces, "pieces"), size).drop("piece_id")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packing_report(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Per piece of ``documents``: where it starts in its document, its length and
    checksum, and its place in the packed sequences."""
    packed = pack_documents(corpus_table(spark, root, "documents"), ranks_path or default_ranks())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         "sequence_id", "offset")
