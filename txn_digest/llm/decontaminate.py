"""Find benchmark passages in training documents with a positional index.

Each benchmark text is cut into windows of consecutive words. Words are counted
over the corpus, and the two rarest words of each window are looked up in the
postings (document, position) of the training words. Subtracting a word's
offset in the window turns its postings into possible window starts; starts
that both lists agree on are exact-phrase candidates, which are then compared
word for word. Common words are never looked up, so the index stores postings
only for the words that windows need.

The benchmark's words and windows and the candidates are written before they are
joined to the corpus, so Spark knows their sizes: it sends them to the documents
where they are small and shuffles where they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ascii_lower, corpus_table, fingerprints, saved

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    plain = ascii_lower(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(plain, SEPARATORS, -1), "")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW, id_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """Every run of ``size`` words of each item; a shorter item is one window."""
    item = (benchmark.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("all"))
            .where((F.size("all") > 0) & F.col("item_id").isNotNull()))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    windows = item.select("item_id", F.explode(
        F.transform(starts, lambda s: F.slice("all", s, size))).alias("window"))
    return (windows.groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
            .withColumn("window_id", F.xxhash64("window")))


def rarest_words(windows: DataFrame, tokens: DataFrame) -> DataFrame:
    """The two rarest distinct words of each window with their offsets, by
    their number of occurrences in the corpus. A window holding a word that the
    corpus lacks cannot occur and is left out."""
    terms = windows.select("window_id", F.size(F.array_distinct("window")).alias("n_terms"),
                           F.posexplode("window").alias("offset", "word"))
    terms = terms.groupBy("window_id", "n_terms", "word").agg(F.min("offset").alias("offset"))
    vocabulary = saved(terms.select("word").distinct(), "vocabulary")
    counts = (tokens.join(vocabulary, "word")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    ranked = (terms.join(counts, "word").groupBy("window_id", "n_terms")
              .agg(F.sort_array(F.collect_list(F.struct("n", "word", "offset"))).alias("found"))
              .where(F.size("found") == F.col("n_terms")))
    return ranked.select("window_id", F.least("n_terms", F.lit(2)).alias("lists"),
                         F.explode(F.slice("found", 1, 2)).alias("term")).select(
        "window_id", "lists", "term.word", "term.offset")


def index_matches(postings: DataFrame, anchors: DataFrame, slop: int = 0) -> DataFrame:
    """Where the rarest words of a window stand in a document as they do in the
    window: ``(r1, r2, window_id, start, distance)``.

    The starts that the two words imply may differ by up to ``slop`` words:
    distance 0 is a candidate for the exact phrase, more is a proximity match.
    """
    starts = (postings.join(anchors, "word")
              .select("r1", "r2", "window_id", "lists", "offset", "word",
                      (F.col("pos") - F.col("offset")).alias("start")))
    if slop == 0:
        return (starts.where("start >= 0").groupBy("r1", "r2", "window_id", "start", "lists")
                .agg(F.size(F.collect_set("word")).alias("n")).where("n = lists")
                .select("r1", "r2", "window_id", "start", F.lit(0).alias("distance")))
    # A band join: one list is put into bands as wide as the slop, the other
    # into its own band and both neighbours.
    band = F.floor(F.col("start") / (slop + 1))
    first = starts.withColumn("band", F.explode(F.array(band - 1, band, band + 1)))
    second = starts.withColumn("band", band).select(
        "r1", "r2", "window_id", "band", F.col("word").alias("other"),
        F.col("start").alias("other_start"))
    apart = F.abs(F.col("start") - F.col("other_start"))
    return (first.join(second, ["r1", "r2", "window_id", "band"])
            .where((apart <= slop) & ((F.col("word") < F.col("other")) | (F.col("lists") == 1)))
            .groupBy("r1", "r2", "window_id", F.greatest("start", F.lit(0)).alias("start"))
            .agg(F.min(apart).alias("distance")))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, slop: int = 0,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with what they share with the benchmark.

    Adds ``n_words``, ``phrases`` (exact occurrences: items, start word, number
    of words), ``nearby`` (with ``slop`` over 0, the start words and items of
    windows that stand there changed: their two rarest words within ``slop`` words of
    their places, and four fifths of all their words around; a passage that lacks
    one of the two is not found),
    ``n_hit`` (words inside any exact occurrence) and ``items``. Null text has no
    words; repeated rows are each reported; benchmark rows without an id are
    left out. Input columns with these names are replaced.
    """
    r1, r2 = fingerprints(F.col(id_col), F.col(text_col))
    rows = docs.select(F.struct("*").alias("row"), r1.alias("r1"), r2.alias("r2"))
    windows = saved(benchmark_windows(benchmark, size), "windows")
    postings = docs.select(r1.alias("r1"), r2.alias("r2"),
                           F.posexplode(words(F.col(text_col))).alias("pos", "word"))
    anchors = saved(rarest_words(windows, postings.select("word")), "anchors")
    found = saved(index_matches(postings, anchors, slop).join(windows, "window_id")
                  .groupBy("r1", "r2").agg(F.collect_set(F.struct(
                      "start", "distance", "window", "items")).alias("found")), "candidates")

    is_exact = lambda m: (m["distance"] == 0) & (F.slice("words", m["start"] + 1, F.size(m["window"])) == m["window"])
    exact = F.filter("found", is_exact)
    around = lambda m: F.slice("words", F.greatest(m["start"] + 1 - slop, F.lit(1)).cast("int"),
                               F.size(m["window"]) + 2 * slop)
    near = F.filter("found", lambda m: F.lit(slop > 0) & ~is_exact(m) & (
        5 * F.size(F.array_intersect(m["window"], around(m))) >= 4 * F.size(F.array_distinct(m["window"]))))
    spans = F.array_sort(F.transform("phrases", lambda p: F.struct(
        p["start"].alias("start"), (p["start"] + p["length"]).alias("stop"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("stop"), F.lit(0).alias("n")),
        lambda a, s: F.struct(F.greatest(a["stop"], s["stop"]).alias("stop"), (
            a["n"] + F.greatest(s["stop"] - F.greatest(a["stop"], s["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"].cast("long"))
    return (rows.join(found, ["r1", "r2"], "left")
            .withColumn("words", words(F.col("row")[text_col]))
            .withColumn("found", F.coalesce("found", F.array()))
            .withColumn("phrases", F.transform(exact, lambda m: F.struct(
                m["start"].alias("start"), F.size(m["window"]).alias("length"),
                m["items"].alias("items"))))
            .select("row.*", F.struct(
                F.size("words").cast("long").alias("n_words"), "phrases",
                F.transform(near, lambda m: F.struct(
                    m["start"].alias("start"), m["distance"].alias("distance"),
                    m["items"].alias("items"))).alias("nearby"),
                covered.alias("n_hit"),
                F.array_distinct(F.flatten(F.transform("phrases", lambda p: p["items"])))
                .alias("items")).alias("_found"))
            .withColumns({n: F.col("_found")[n]
                          for n in ("n_words", "phrases", "nearby", "n_hit", "items")})
            .drop("_found"))


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie inside benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def decontamination_report(spark: SparkSession, root: str, slop: int = 2) -> DataFrame:
    """Per document of ``documents``: words, words inside passages of
    ``benchmark``, the items they come from, and the verdict.

    ``near_items`` lists the items of which the document holds a passage only in part or
    changed by up to ``slop`` words. They do not count towards the verdict.
    """
    found = find_benchmark_text(corpus_table(spark, root, "documents").select("doc_id", "text"),
                                corpus_table(spark, root, "benchmark"), slop=slop)
    near = F.array_except(F.flatten(F.transform("nearby", lambda m: m["items"])), "items")
    names = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
                        F.sort_array(near).alias("near_items"))
