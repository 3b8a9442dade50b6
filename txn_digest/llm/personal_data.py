r"""Find personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Words that stand
near one such value in several different contexts and hardly anywhere else disclose it
as well, however harmless they look. How much a word discloses is measured over the
corpus: the mutual information of word and value, as a share of the information in
the value itself, so 1 means that the word never occurs without it.

Spark's functions return matches without positions, but the text around the matches of a
pattern is what splitting at the pattern returns, and adding up both lengths gives the
positions. In the patterns, ``++`` and the look-behinds change no match: they keep long
texts from being scanned again and again or from overflowing the stack.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import corpus_table, fingerprints, saved

KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}  # no match without them
TERM = "term"
NEARBY = 80
LETTERS = r"\p{L}\p{M}\p{N}"
WORD = rf"[{LETTERS}]++"
WHOLE_WORD = rf"(?<=[^{LETTERS}]){WORD}(?=[^{LETTERS}])"


def luhn_valid(digits: Column) -> Column:
    """The card-number checksum: every second digit from the right is doubled."""
    def value(at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when(at % 2 == 0, doubled).otherwise(digit)
    total = F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0),
                        lambda total, at: total + value(at))
    return total % 10 == 0


def is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.char_length(digits)
    parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    small = F.forall(parts, lambda p: (F.char_length(p) < 3) | ((F.char_length(p) == 3) & (p <= "255")))
    return (F.when(kind == "ip", small)
            .when(kind == "card", F.when(n.between(12, 19), luhn_valid(digits)).otherwise(False))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def located(rows: DataFrame, found: Column) -> DataFrame:
    """Matches with their positions: ``(r1, r2, kind, value, start, stop, before,
    after)``, in characters, the end exclusive, with the text nearby. That text has one
    more character at either end, which tells whether the words there are whole.

    ``found`` is an array of ``(kind, gaps, matches)`` for each row's text.
    """
    one = rows.select("r1", "r2", F.explode(found).alias("f")).where(F.size("f.matches") > 0)
    end = lambda gap, other: F.when(F.char_length(gap) > NEARBY, "").otherwise(F.coalesce(other, F.lit(" ")))
    one_char, some = F.lit(1), F.lit(NEARBY + 1)

    def before(m: Column, i: Column) -> Column:
        gap = F.get("f.gaps", i)
        return F.concat(end(gap, F.right(F.get("f.matches", i - 1), one_char)), F.right(gap, some), F.left(m, one_char))

    def after(m: Column, i: Column) -> Column:
        gap = F.get("f.gaps", i + 1)
        return F.concat(F.right(m, one_char), F.left(gap, some), end(gap, F.left(F.get("f.matches", i + 1), one_char)))

    each = F.transform("f.matches", lambda m, i: F.struct(
        m.alias("value"), F.char_length(F.get("f.gaps", i)).alias("gap"),
        before(m, i).alias("before"), after(m, i).alias("after")))
    # Repeated rows have equal keys and equal matches.
    matches = (one.select("r1", "r2", "f.kind", F.posexplode(each).alias("at", "m"))
               .select("r1", "r2", "kind", "at", "m.*").distinct())
    so_far = Window.partitionBy("r1", "r2", "kind").orderBy("at")
    stop = F.sum(F.col("gap") + F.char_length("value")).over(so_far)
    return (matches.withColumn("stop", stop)
            .withColumn("start", F.col("stop") - F.char_length("value")).drop("at", "gap"))


def splits(kind: str, text: Column, pattern: Column, possible: Column | None = None) -> Column:
    possible = F.lit(True) if possible is None else possible
    return F.struct(F.lit(kind).alias("kind"),
                    F.when(possible, F.split(text, pattern, -1)).alias("gaps"),
                    F.when(possible, F.regexp_extract_all(text, pattern, F.lit(0))).alias("matches"))


def disclosing_terms(rows: DataFrame, base: DataFrame, threshold: float, min_contexts: int
                     ) -> DataFrame:
    """Where words that disclose a value occur: ``(r1, r2, term, disclosure)``.

    A word counts only if it stands near the value in ``min_contexts`` different
    contexts, so copies of one text prove nothing.
    """
    value = F.xxhash64("kind", F.lower("value"))
    sides = [F.regexp_extract_all(F.lower(side), F.lit(WHOLE_WORD), F.lit(0)).alias(side) for side in ("before", "after")]
    near = (base.select("kind", value.alias("entity"), F.xxhash64("before", "after").alias("context"), *sides)
            .select("*", F.explode(F.array_union("before", "after")).alias("term"))
            .withColumns({side: F.array_contains(side, F.col("term")).cast("long") for side in ("before", "after")}))
    entities = base.groupBy(value.alias("entity")).agg(F.count(F.lit(1)).alias("n_entity"))
    words = saved(rows.agg(F.sum(F.char_length("text") - F.char_length(F.translate("text", " ", "")) + 1)
                           .alias("n_words")), "words")
    information = F.greatest(F.log("n_words") - F.log("n_entity"), F.lit(1e-9))

    def telling(pairs: DataFrame, n_term: str) -> DataFrame:
        share = F.least("together", n_term) / F.col(n_term)
        return pairs.withColumn("disclosure", 1 + F.log(share) / information).where(
            F.col("disclosure") >= threshold)

    # A word may stand near several values at once, but before only one of each kind and
    # after only one. So it occurs at least as often as it stands on one side of one kind.
    # That bound rules out common words before the corpus is searched for the others.
    nearby = (near.groupBy("kind", "term").agg(F.greatest(F.sum("before"), F.sum("after")).alias("n"))
              .groupBy("term").agg(F.max("n").alias("n_near")))
    pairs = (near.groupBy("entity", "term").agg(
        F.count_distinct("context").alias("contexts"), F.count(F.lit(1)).alias("together"))
        .where(F.col("contexts") >= min_contexts)
        .join(entities, "entity").join(nearby, "term").join(F.broadcast(words)))
    pairs = saved(telling(pairs, "n_near").drop("disclosure"), "pairs")
    # The candidates are a written table, so Spark broadcasts them if they are small and can
    # split a common word's rows if not.
    candidates = saved(pairs.select("term").distinct(), "candidates")
    tokens = rows.select("r1", "r2", F.explode(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("term"))
    places = saved(tokens.join(candidates, "term")
                   .groupBy("r1", "r2", "term").agg(F.count(F.lit(1)).alias("n")), "places")
    totals = places.groupBy("term").agg(F.sum("n").alias("n_term"))
    terms = saved(telling(pairs.join(totals, "term"), "n_term")
                  .groupBy("term").agg(F.max("disclosure").alias("disclosure")), "terms")
    return places.join(terms, "term").select("r1", "r2", "term", "disclosure")


def find_personal_data(docs: DataFrame, threshold: float = 0.95, min_contexts: int = 3,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``, the personal data and disclosing words in the text as
    ``(start, stop, kind)`` in order, and the text with them replaced by their kind;
    words that never occur without the value they disclose are removed. Values that overlap are
    replaced together.

    Null text is empty. Repeated rows get the same spans. An input column named
    ``spans`` is replaced.
    """
    r1, r2 = fingerprints(F.col(id_col), F.col(text_col))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(r1.alias("r1"), r2.alias("r2"), text.alias("text"))
    found = F.array(*[splits(k, F.col("text"), F.lit(p), F.col("text").contains(SIGNS[k]))
                      for k, p in KINDS.items()])
    base = saved(located(rows, found).where(is_valid(F.col("kind"), F.col("value"))), "personal-data")

    terms = disclosing_terms(rows, base, threshold, min_contexts)
    word = F.concat(F.lit(rf"(?iu)(?<![{LETTERS}])\Q"), F.col("term"), F.lit(rf"\E(?![{LETTERS}])"))
    removed = (rows.join(terms, ["r1", "r2"])
               .withColumns({"kind": F.when(F.col("disclosure") >= 1, "removed").otherwise(TERM)}))
    gaps = F.array(F.struct(F.concat_ws(":", "kind", "term").alias("kind"), F.split("text", word, -1)
                            .alias("gaps"), F.regexp_extract_all("text", word, F.lit(0)).alias("matches")))
    words = located(removed, gaps).withColumn("kind", F.split_part("kind", F.lit(":"), F.lit(1)))

    order = reduce(lambda rest, k: F.when(F.col("kind") == k[1], k[0]).otherwise(rest),
                   enumerate(KINDS), F.lit(len(KINDS)))
    spans = (base.select("r1", "r2", "kind", "start", "stop")
             .union(words.select("r1", "r2", "kind", "start", "stop"))
             .groupBy("r1", "r2").agg(F.sort_array(F.collect_list(F.struct(
                 "start", order.alias("order"), "stop", "kind"))).alias("all")))
    # A disclosing word inside a value is part of it.
    inside = F.filter("all", lambda s: (s["order"] < len(KINDS)) | ~F.exists("all", lambda b: (
        (b["order"] < len(KINDS)) & (b["start"] < s["stop"]) & (s["start"] < b["stop"]))))
    spans = spans.select("r1", "r2", F.transform(inside, lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))).alias("_found"))

    label = lambda s: F.when(s["kind"] == "removed", "").otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
    clean = F.aggregate("_found", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
                        lambda a, s: F.when(s["start"] < a["at"], F.struct(a["text"].alias("text"), F.greatest(
                            a["at"], s["stop"]).alias("at"))).otherwise(F.struct(F.concat(
                            a["text"], F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")),
                            label(s)).alias("text"), s["stop"].alias("at"))),
                        lambda a: F.concat(a["text"], F.substring(text, (a["at"] + 1).cast("int"), F.char_length(text))))
    empty = F.array().cast("array<struct<start:bigint,stop:bigint,kind:string>>")
    return (docs.withColumns({"_r1": r1, "_r2": r2})
            .join(spans.withColumnsRenamed({"r1": "_r1", "r2": "_r2"}), ["_r1", "_r2"], "left")
            .withColumn("_found", F.coalesce("_found", empty))
            .withColumn(text_col, clean).withColumn("spans", F.col("_found")).drop("_r1", "_r2", "_found"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents``: how many values of each kind it holds, a digest of
    their positions, and all spans with those of disclosing words."""
    found = find_personal_data(corpus_table(spark, root, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
