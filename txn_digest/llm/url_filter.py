"""Accept or reject web addresses by rules and, where none fits, by their spelling.

Two models, one for addresses that the rules accept and one for those they reject,
give each byte of an address a probability after the bytes before it, blending
contexts of every length up to :data:`CONTEXT`. Their counts are a table that grows
with the addresses, and addresses are joined to it by the grams they hold. An address
is rejected if the mean log-likelihood difference per byte is below a threshold
calibrated on addresses held out from the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import ascii_lower, corpus_table, fingerprints, saved

CONTEXT = 8
LIMIT, BINS = 20.0, 1600  # of the score, from -LIMIT to LIMIT
UNIT = 1e-6  # of a gram's difference; whole numbers add up to the same sum in any order
VERDICTS = ("allow", "block")
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, A-Z lower-cased, up to ``/``, ``?``
    or ``#``, and from there the path up to ``?`` or ``#``. Empty for null and for
    text without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return (ascii_lower(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, ``host/path``) for the host or a domain above it
    whose path begins the address's path; of equally long ones the first."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
                       ).otherwise(found)
    return found


def grams(address: Column) -> Column:
    """Each byte of a non-empty address with the :data:`CONTEXT` bytes before it; zeros
    stand before the address."""
    padded = F.concat(F.lit(bytes(CONTEXT)), address.cast("binary"))
    return F.transform(F.sequence(F.lit(1), F.octet_length(address)),
                       lambda at: F.substring(padded, at, F.lit(CONTEXT + 1)))


def gram_differences(counts: DataFrame) -> DataFrame:
    """``(gram, difference)`` for ``counts(gram, allow, block)``: the difference of both
    blended log-probabilities of a gram's last byte, in :data:`UNIT`.

    A context's counts are trusted as far as they outnumber the different bytes seen
    after it; the rest of the weight goes to the context one byte shorter, and at last
    to an even chance.
    """
    ends = F.transform(F.sequence(F.lit(1), F.lit(CONTEXT + 1)),
                       lambda size: F.substring("gram", CONTEXT + 2 - size, size))
    parts = counts.select("gram", *VERDICTS, F.explode(ends).alias("part"))
    # At most 256 different bytes follow a context.
    after = Window.partitionBy(F.substring("part", F.lit(1), F.octet_length("part") - 1), F.octet_length("part"))
    seen = parts.groupBy("part").agg(*[F.sum(v).alias(v) for v in VERDICTS]).select("part", *[F.struct(
        F.col(v).alias("n"), F.sum(v).over(after).alias("total"),
        F.greatest(F.sum((F.col(v) > 0).cast("long")).over(after), F.lit(1)).alias("kinds")).alias(v) for v in VERDICTS])
    # Sizes are estimated before arrays are exploded: without the hint Spark would broadcast
    # such tables, many times larger than they look.
    chains = parts.select("gram", "part").hint("merge").join(seen, "part").groupBy("gram").agg(F.sort_array(F.collect_list(
        F.struct(F.octet_length("part").alias("size"), *VERDICTS))).alias("chain"))

    def chance(verdict: str) -> Column:
        return F.aggregate("chain", F.lit(1 / 256), lambda shorter, c: (
            (c[verdict]["n"] + c[verdict]["kinds"] * shorter) / (c[verdict]["total"] + c[verdict]["kinds"])))

    return chains.select("gram", F.round((F.log(chance("allow")) - F.log(chance("block"))) / UNIT)
                         .cast("long").alias("difference"))


def spelling_scores(addresses: DataFrame) -> tuple[DataFrame, float]:
    """``(r1, r2, score)`` by the address's fingerprints, above 0 where it reads like
    accepted ones, and the threshold, from all rows of ``addresses(address, verdict)``.

    Of the addresses with a verdict four fifths are counted, and one fifth, chosen by a
    hash, sets the threshold that errs least on either verdict. Those held out and those
    without a verdict are scored. If a verdict has no rows there is nothing to tell
    apart, and every address is accepted.
    """
    r1, r2 = fingerprints(F.col("address"))
    held_out = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    known = saved(addresses.where("address != ''").groupBy("address").agg(
        *[F.count_if(F.col("verdict") == v).alias(v) for v in VERDICTS],
        F.count_if(F.col("verdict").isNull()).alias("unknown"))
        .select("address", r1.alias("r1"), r2.alias("r2"), held_out.alias("held_out"), *VERDICTS, "unknown"), "addresses")
    counted = known.select(grams(F.col("address")).alias("grams"), *[
        F.when(F.col("held_out"), 0).otherwise(F.col(v)).alias(v) for v in VERDICTS])
    counts = saved(counted.select(F.explode("grams").alias("gram"), *VERDICTS)
                   .groupBy("gram").agg(*[F.sum(v).alias(v) for v in VERDICTS]), "grams")
    held = (known.where("held_out or unknown > 0")
            .select("r1", "r2", F.explode(grams(F.col("address"))).alias("gram")))
    # Most addresses share their first bytes; Spark can split the join with a written table.
    differences = saved(gram_differences(counts), "differences")
    scores = saved(held.hint("merge").join(differences, "gram").groupBy("r1", "r2").agg(
        (F.sum("difference") * UNIT / F.count(F.lit(1))).alias("score")), "scores")
    if None in counts.agg(*[F.max(F.when(F.col(v) > 0, True)) for v in VERDICTS]).first():
        return scores, -np.inf

    bins = (known.where("held_out").join(scores, ["r1", "r2"])
            .groupBy(F.width_bucket("score", F.lit(-LIMIT), F.lit(LIMIT), F.lit(BINS)).alias("bin"))
            .agg(*[F.sum(v).alias(v) for v in VERDICTS]).toPandas())
    share = {v: np.bincount(bins["bin"], bins[v], BINS + 2) / max(bins[v].sum(), 1) for v in VERDICTS}
    # Below bin b: accepted addresses lost, rejected ones caught.
    errors = np.cumsum(share["allow"]) - np.cumsum(share["block"])
    best = np.flatnonzero(errors <= errors.min() + 1e-9).mean()  # the middle of the gap
    return scores, float(LIMIT * (2 * best / BINS - 1))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url_col: str = "url"
               ) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decided (null if none) and
    the ``verdict``, ``allow`` or ``block``, replacing input columns of these names.

    Repeated rows are judged alike; null and other text without a host fits no rule,
    has no characters to hold against it and is scored 0.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("found"),
                       ascii_lower(F.concat("host", "path")).alias("address"))
    scores, threshold = spelling_scores(rows.select("address", "found.verdict"))
    r1, r2 = fingerprints(F.col("address"))
    learned = F.when(F.coalesce("score", F.lit(0.0)) >= threshold, "allow").otherwise("block")
    return (rows.withColumns({"r1": r1, "r2": r2}).join(scores, ["r1", "r2"], "left").withColumn("learned", learned)
            .select("row.*", F.struct("host", "path", "found.rule", F.coalesce(
                "found.verdict", "learned").alias("verdict")).alias("_judged"))
            .withColumns({n: F.col("_judged")[n] for n in ("host", "path", "rule", "verdict")})
            .drop("_judged"))


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """Per page of ``pages``: host, path, the rule that decided, and the verdict."""
    pages = corpus_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
