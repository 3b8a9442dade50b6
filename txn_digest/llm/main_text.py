"""Extract the main text of web pages.

Blocks of text inside elements that are declared to be something else (navigation,
footers, forms, adverts, comments) are skipped while a page is parsed. What is left
is compared with the page of the same host whose URL path is nearest, unless that is
a copy: the longest common subsequence of their lines is the host's template and is
deleted, except inside an article that the page itself marks as such.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import rank_within
from .common import corpus_table, fingerprints, saved
from .url_filter import host_and_path

SKIPPED = frozenset({"title", "script", "style", "noscript", "template", "nav", "header",
                     "footer", "aside", "form", "button", "select", "dialog", "iframe", "svg"})
# Names in class, id and role attributes that mark an element as not the main text. Only
# whole names count: "has-sidebar" says something else than "sidebar".
MARKS = frozenset({"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs",
                   "comment", "comment-list", "comment-respond", "comments", "comments-area", "consent", "cookie", "cookie-banner", "cookie-notice", "cookies",
                   "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
                   "promo", "related", "related-posts", "share", "sidebar", "site-footer", "site-header",
                   "social", "sponsored", "subscribe"})
# These hold the main text, whatever their attributes say.
KEPT = frozenset({"html", "body", "main", "article"})
INLINE = frozenset({"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "dfn", "em", "font",
                    "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
                    "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"})
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                  "source", "track", "wbr"})
ARTICLE = frozenset({"article", "main"})
BLOCKS = "array<struct<text string, loose int>>"
# Elements whose end tags may be left out: a start tag ends the nearest open element of
# the first set, looking outwards up to one of the second.
_CELLS = frozenset({"td", "th"})
_GROUPS = frozenset({"tbody", "thead", "tfoot"})
_TABLE = frozenset({"table"})
_LIST = (frozenset({"li"}), frozenset({"ul", "ol", "menu"}))
_TERMS = (frozenset({"dt", "dd"}), frozenset({"dl"}))
_PARAGRAPH = (frozenset({"p"}), _CELLS | _TABLE | {"button", "caption", "object"})
ENDED_BY = {"li": _LIST, "dt": _TERMS, "dd": _TERMS, "td": (_CELLS, _TABLE | {"tr"}),
            "th": (_CELLS, _TABLE | {"tr"}), "tr": (frozenset({"tr"}), _TABLE), **dict.fromkeys(_GROUPS, (_GROUPS, _TABLE))}
ENDS_PARAGRAPH = frozenset({
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
    "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"})
NEAR = 128  # pages of a host that one window looks at
HELD_BITS = 1 << 28  # of a comparison whose rows are all kept


class Page(HTMLParser):
    """Collects blocks as ``(text, number)``; blocks inside an article have no
    number, the others are numbered from 0."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[tuple[str, int | None]] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, bool]] = []  # elements from the outermost, and whether each is skipped
        self.counts: Counter[str] = Counter()  # of open elements: spares most searches among them
        self.loose = self.articles = self.skipping = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.blocks.append((text, None if self.articles else self.loose))
            self.loose += not self.articles

    def leave(self, first: int, last: int | None = None) -> None:
        for tag, skipped in self.open[first:last]:
            self.skipping -= skipped
            self.articles -= tag in ARTICLE
            self.counts[tag] -= 1
        del self.open[first:last]

    def end_nearest(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """End the innermost open element of ``tags`` with all it holds, if there is
        one inside the innermost element of ``within``."""
        if not any(self.counts[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, -1, -1):
            tag = self.open[at][0]
            if tag in tags:
                self.leave(at)
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if tag in ENDS_PARAGRAPH:
                self.end_nearest(*_PARAGRAPH)
            if tag in ENDED_BY:
                self.end_nearest(*ENDED_BY[tag])
        elif tag == "br" and not self.skipping:
            self.parts.append(" ")
        if tag not in VOID:
            skipped = tag in SKIPPED or tag not in KEPT and any(
                k in ("class", "id", "role") and not MARKS.isdisjoint((v or "").lower().split()) for k, v in attrs)
            self.open.append((tag, skipped))
            self.skipping += skipped
            self.articles += tag in ARTICLE
            self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
            # A stray end tag in a cell ends nothing around its table.
            self.end_nearest(frozenset({tag}), frozenset() if tag in KEPT else _TABLE)
        elif self.counts[tag]:
            at = next(at for at in range(len(self.open) - 1, -1, -1) if self.open[at][0] == tag)
            self.leave(at, at + 1)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if IE]>`` are comments, whatever they hold."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)


def subsequence_rows(lines: list[str], other: list[str]) -> Iterator[int]:
    """For each line, the comparison with ``other`` so far as one large integer: its bits
    are unset where a longest common subsequence grows, so long pages stay fast."""
    places: dict[str, int] = {}
    for at, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << at
    full = row = (1 << len(other)) - 1
    for line in lines:
        same = row & places.get(line, 0)
        row = (row + same | row - same) & full
        yield row


def common_lines(lines: list[str], other: list[str]) -> list[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``.

    Equal beginnings and ends are set aside. Pages too long for all rows of the comparison
    to be kept are halved where the halves have most in common, so memory does not grow
    with the square of their length.
    """
    start = len(os.path.commonprefix([lines, other]))
    tail = len(os.path.commonprefix([lines[start:][::-1], other[start:][::-1]]))
    ends = [*range(len(lines) - tail, len(lines))]
    own, rest = lines[start:len(lines) - tail], other[start:len(other) - tail]
    if len(own) < 2 or len(own) * len(rest) < HELD_BITS:
        return [*range(start), *(start + at for at in _traced(own, rest)), *ends]
    half = len(own) // 2
    lengths = [_lengths(own[:half], rest), _lengths(own[half:][::-1], rest[::-1])[::-1]]
    cut = int((lengths[0] + lengths[1]).argmax())
    found = common_lines(own[:half], rest[:cut]) + [half + at for at in common_lines(own[half:], rest[cut:])]
    return [*range(start), *(start + at for at in found), *ends]


def _lengths(lines: list[str], other: list[str]) -> np.ndarray:
    """How long a subsequence ``lines`` share with each beginning of ``other``."""
    *_, row = subsequence_rows(lines, other)
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(other) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate(([0], np.cumsum(1 - bits[:len(other)].astype(int))))


def _traced(lines: list[str], other: list[str]) -> list[int]:
    rows, found = [*subsequence_rows(lines, other)], []
    i, j = len(lines), len(other)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> (j - 1) & 1:
            found.append(i)
            j -= 1
    return found[::-1]


def nearest_others(pages: DataFrame) -> DataFrame:
    """For each of the distinct ``pages(host, path, page)`` the page with different
    content on its host whose path shares the longest beginning with its own, as
    ``other_path`` and ``other``; hosts without different pages are left out.

    In the order of paths, that is the last different page before or the first after.
    ``page`` identifies the content, and runs of equal pages are stepped over.
    """
    order = saved(rank_within(pages, ["host"], [F.col("path"), F.col("page")], "rank"), "page-order")
    last = order.select("host", (F.col("rank") + 1).alias("rank"), F.col("page").alias("last"))
    # A run of equal pages begins at its first rank. Windows over a few pages each, and one
    # over their summaries, find the beginnings around every page of a large host.
    begins = F.when(~F.col("last").eqNullSafe(F.col("page")), F.col("rank"))
    runs = (order.join(last, ["host", "rank"], "left").withColumn("begin", begins)
            .withColumn("part", F.floor(F.col("rank") / NEAR)))
    own, parts = Window.partitionBy("host", "part").orderBy("rank"), Window.partitionBy("host").orderBy("part")
    first, end = Window.unboundedPreceding, Window.unboundedFollowing
    around = runs.groupBy("host", "part").agg(F.max("begin").alias("high"), F.min("begin").alias("low")).select(
        "host", "part", F.max("high").over(parts.rowsBetween(first, -1)).alias("high"),
        F.min("low").over(parts.rowsBetween(1, end)).alias("low"))
    runs = (runs.withColumns({"begin": F.max("begin").over(own.rowsBetween(first, 0)),
                              "next": F.min("begin").over(own.rowsBetween(1, end))})
            .join(around, ["host", "part"])
            .select("host", "path", "page", (F.coalesce("begin", "high") - 1).alias("before"),
                    F.coalesce("next", "low").alias("after")))
    for side in ("before", "after"):
        there = order.select("host", F.col("rank").alias(side), F.struct("path", "page").alias(f"{side}_page"))
        runs = runs.join(there, ["host", side], "left")

    def shared(path: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([-1 if b is None else len(os.path.commonprefix([a, b])) for a, b in zip(path, other)],
                         dtype="int64")

    length = F.pandas_udf(shared, "long")
    other = F.when(length("path", "after_page.path") > length("path", "before_page.path"),
                   F.col("after_page")).otherwise(F.col("before_page"))
    return (runs.withColumn("found", other).where("found is not null")
            .select("host", "path", "page", F.col("found.path").alias("other_path"), F.col("found.page").alias("other")))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with the HTML column replaced by ``text``, the blocks of the main text
    in page order, joined by an empty line.

    Null, empty and unparsable pages have empty text. Pages without a host are compared
    with each other. Pages with equal blocks are copies, which say nothing about what
    belongs to the host, so a host that has only copies of one page keeps all lines.
    An input column named ``text`` is replaced.
    """
    def parse(pages: pd.Series) -> pd.Series:
        return pd.Series([Page(html).blocks if html else [] for html in pages])

    def shared(own: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([common_lines(list(a), list(b)) for a, b in zip(own, other)])

    host, path = host_and_path(F.col(url_col))
    blocks = F.pandas_udf(parse, BLOCKS)(F.col(html_col))
    parsed = saved(pages.select(F.struct(*[c for c in pages.columns if c != html_col]).alias("row"),
                                host.alias("host"), path.alias("path"), blocks.alias("blocks")), "blocks")
    parsed = parsed.withColumn("page", F.struct(*[h.alias(f"h{i}") for i, h in enumerate(fingerprints(F.col("blocks")))]))
    loose = F.transform(F.filter("blocks", lambda b: b["loose"].isNotNull()), lambda b: b["text"])
    sites = saved(parsed.where(F.exists("blocks", lambda b: b["loose"].isNotNull()))
                  .groupBy("host", "path", "page").agg(F.first(loose).alias("lines")), "loose-lines")
    others = sites.select("host", F.col("path").alias("other_path"), F.col("page").alias("other"),
                          F.col("lines").alias("other_lines"))
    compared = (nearest_others(sites.select("host", "path", "page")).join(sites, ["host", "path", "page"])
                .join(others, ["host", "other_path", "other"]))
    deleted = saved(compared.select("host", "path", "page", F.pandas_udf(shared, "array<int>")(
        "lines", "other_lines").alias("gone")).where(F.size("gone") > 0), "template")
    kept = F.filter("blocks", lambda b: b["loose"].isNull() | ~F.array_contains(
        F.coalesce("gone", F.array().cast("array<int>")), b["loose"]))
    return (parsed.join(deleted, ["host", "path", "page"], "left")
            .select("row.*", F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("_text"))
            .withColumn("text", F.col("_text")).drop("_text"))


def main_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Per page of ``pages``: its URL, main text and length in characters."""
    texts = extract_main_text(corpus_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
