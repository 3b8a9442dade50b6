"""Jobs over the distinct texts of the exports: dates, amounts and scheme names.

Texts are counted first and parsed after, so each distinct text is parsed
once however many rows repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import (format_amount, html_escape, parse_amount_text, parse_date_text,
                              scheme_key)
from ..session import prepare
from ..sources.tables import Tables


def _texts(spark: SparkSession, root: str, pairs) -> DataFrame:
    t = Tables(prepare(spark), root)
    parts = [getattr(t, table).select(F.col(col).alias("text")) for table, col in pairs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return (out.where(F.col("text").isNotNull()).groupBy("text")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def date_text_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct date text of both reports, parsed day first (NULL when invalid)."""
    texts = _texts(spark, root, [("sip_registrations", "submission_date"),
                                 ("lumpsum_txns", "txn_date")])
    return texts.select("text", parse_date_text("text").alias("parsed"), "n_rows")


def amount_text_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct amount text, its value and how digests show it."""
    texts = _texts(spark, root, [("sip_registrations", "installment_amt"),
                                 ("lumpsum_txns", "investment_amt")])
    value = parse_amount_text("text")
    return texts.select("text", value.alias("value"), format_amount(value).alias("shown"),
                        "n_rows")


def html_escaped_schemes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct scheme name escaped for HTML."""
    texts = _texts(spark, root, [("sip_registrations", "scheme"), ("lumpsum_txns", "scheme")])
    escaped = html_escape("text")
    return texts.select(F.col("text").alias("scheme"), escaped.alias("escaped"),
                        (escaped != F.col("text")).alias("changed"))


def scheme_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Scheme spellings that differ only in case or blanks, with the usual one.

    The usual spelling has the most rows, ties to the smaller text.
    """
    per_text = _texts(spark, root, [("sip_registrations", "scheme"), ("lumpsum_txns", "scheme")])
    usual = F.min(F.struct((-F.col("n_rows")).alias("m"), F.col("text").alias("text")))
    return (per_text.withColumn("scheme_key", scheme_key("text"))
            .groupBy("scheme_key")
            .agg(F.sum("n_rows").cast("long").alias("n_rows"),
                 F.sort_array(F.collect_list("text")).alias("variants"),
                 usual.alias("u"))
            .select("scheme_key", "n_rows", "variants", F.col("u.text").alias("usual")))
