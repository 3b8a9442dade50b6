"""Turn the raw ``documents`` of a folder of tables into packed training sequences.

Each stage takes ``(spark, docs, root)``, works on everything its predecessor kept
and returns a table with the columns of ``documents``; the last returns pieces of
token sequences. :func:`run` writes each stage's result to the cluster's shared
folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_digest.llm import decontaminate, line_dedup, packing, quality, simhash
from txn_digest.llm.common import corpus_table, saved


def reject_bad_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier finds low-quality or abusive."""
    model = quality.train(docs, corpus_table(spark, root, "labels"))
    return quality.with_badness(docs, model).where("badness <= 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep lines that several documents share in one of them only. Documents that
    consist of nothing else stay, with the text that is left."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies, and one
    document of a group without ids."""
    marked = saved(simhash.with_fingerprints(docs), "marked")
    groups = simhash.group_near_copies(marked)
    return (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .dropDuplicates(["group_id"]).select(docs.columns))


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontaminate.find_benchmark_text(docs, corpus_table(spark, root, "benchmark"))
    return found.where(~decontaminate.contaminated(F.col("n_hit"), F.col("n_words"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences."""
    return packing.pack_documents(docs, packing.default_ranks())


STAGES = [
    ("quality", reject_bad_documents),
    ("repeated lines", drop_repeated_lines),
    ("near-copies", keep_one_near_copy),
    ("benchmark text", remove_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
