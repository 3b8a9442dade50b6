"""Drop lines that several documents share, keeping one copy.

Lines are exploded with their position, normalised and hashed; one aggregation
finds the hashes held by several documents, and only the positions to drop
travel back to the documents, whose remaining lines are joined in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import BLANKS, ascii_lower, corpus_table, fingerprints, saved


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with shared lines removed from the text, plus ``n_lines`` (before
    removal) and ``n_dropped``.

    Lines are split at ``\\n`` and compared without surrounding blanks and with
    A-Z lower-cased. A line of at least ``min_chars`` characters found in at
    least ``min_docs`` documents stays only in the smallest id holding it (every
    time it occurs there). Null or empty text is one empty line. Rows that
    repeat an id count as one document; rows without an id are not compared and
    keep all lines. Other columns pass through; an input column named
    ``n_lines`` or ``n_dropped`` is replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1).alias("lines"))
    row_key = fingerprints(F.col("id"), F.col("lines"))
    lines = (rows.where(F.col("id").isNotNull())
             .select("id", row_key[0].alias("r1"), row_key[1].alias("r2"),
                     F.posexplode("lines").alias("pos", "line"))
             .withColumn("key", F.trim(ascii_lower(F.col("line")), F.lit(BLANKS)))
             .where(F.char_length("key") >= min_chars))
    line_key = fingerprints(F.col("key"))
    lines = lines.select("id", "r1", "r2", "pos", line_key[0].alias("k1"), line_key[1].alias("k2"))

    # With two documents as the threshold, differing extremes tell as much as a
    # distinct count, which would need another shuffle.
    spread = (F.min("id") != F.max("id") if min_docs == 2
              else F.count_distinct("id") >= min_docs)
    # A join with a written table, unlike one with an aggregation, can be split by Spark
    # where one line fills a large part of the corpus.
    shared = saved(lines.groupBy("k1", "k2").agg(F.min("id").alias("keeper"), spread.alias("shared"))
                   .where("shared").drop("shared"), "shared-lines")
    dropped = (lines.join(shared, ["k1", "k2"]).where("id != keeper")
               .groupBy("r1", "r2").agg(F.sort_array(F.collect_set("pos")).alias("gone")))

    # The runs between dropped positions are sliced out whole, so the work is
    # linear in the number of lines.
    ends = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size("lines")))
    runs = F.zip_with(F.slice(ends, 1, F.size(ends) - 1), F.slice(ends, 2, F.size(ends) - 1),
                      lambda a, b: F.slice(F.col("lines"), a + 2, b - a - 1))
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.flatten(runs))
    return (rows.withColumns({"r1": row_key[0], "r2": row_key[1]})
            .join(dropped, ["r1", "r2"], "left")
            .select("row.*", F.array_join(kept, "\n").alias("_kept"),
                    F.size("lines").cast("long").alias("_n_lines"),
                    F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("_n_dropped"))
            .withColumns({text_col: F.col("_kept"), "n_lines": F.col("_n_lines"),
                          "n_dropped": F.col("_n_dropped")})
            .drop("_kept", "_n_lines", "_n_dropped"))


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: lines before removal, lines dropped, and
    the SHA-256 of the text that stays."""
    kept = drop_shared_lines(corpus_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2("text", 256).alias("kept_sha256"))
