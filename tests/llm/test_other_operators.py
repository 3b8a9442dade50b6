"""Packing, URLs, web pages and embeddings against plain Python, on made-up rows."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txn_digest.llm import embedding_dedup, main_text, packing, url_filter
from txn_digest.llm.common import fingerprints


def test_packed_pieces_give_back_every_token(spark):
    texts = ["", None, "It's  a <|endoftext|> test\n\n  1234 été 😀", "word " * 700, "x", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = packing.pack_documents(docs, packing.default_ranks(), size=128).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r.start, r.ids) for r in got if r.doc_id == i)
        assert [t for _, ids in pieces for t in ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 128
    assert packing.pack_documents(docs.limit(0), packing.default_ranks()).count() == 0


def test_rules_decide_before_spelling(spark):
    urls = ["http://A.example.org/en/17?x=/es/", "https://example.org/es/1", "x://org/", "http://notexample.org/es/",
            "http://b.com/de/", "http://org", None, "no address", "http://c.net/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages).collect()}
    assert got == {0: ("a.example.org", "/en/17", "example.org/en/1"), 1: ("example.org", "/es/1", "example.org/es/"),
                   2: ("org", "/", "org/"), 3: ("notexample.org", "/es/", "org/"), 4: ("b.com", "/de/", "com/de/"),
                   5: ("org", "", None), 6: ("", "", None), 7: ("", "", None), 8: ("c.net", "/fr/", None)}


def test_spelling_models_tell_held_out_addresses_apart(spark):
    rng = np.random.default_rng(3)
    word = {"allow": ("garden", "museum", "school"), "block": ("casino", "poker", "bonus")}
    rows = [(v, f"{rng.choice(w)}-{rng.choice(w)}{rng.integers(99)}.net/") for v, w in word.items() for _ in range(300)]
    new = {f"my{w[0]}{w[1]}.net/": v for v, w in word.items()}
    assert spelling_verdicts(spark, rows, new) == new


def test_spelling_beyond_latin_letters_counts(spark):
    rng = np.random.default_rng(3)
    word = {"allow": ("музеи", "школа", "книги"), "block": ("казик", "покер", "бонус")}
    rows = [(v, f"a.net/{rng.choice(w)}-{rng.choice(w)}{rng.integers(10, 99)}") for v, w in word.items() for _ in range(300)]
    new = {f"a.net/{w[0]}-{w[1]}-{w[2]}": v for v, w in word.items()}
    assert spelling_verdicts(spark, rows, new) == new


def test_contexts_of_grams_are_not_broadcast(spark):
    counts = spark.createDataFrame([(bytes(range(9)), 2, 1)], "gram binary, allow long, block long")
    plan = url_filter.gram_differences(counts)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def spelling_verdicts(spark, judged, new):
    rows = spark.createDataFrame([*judged, *((None, a) for a in new)], "verdict string, address string")
    scores, threshold = url_filter.spelling_scores(rows)
    found = rows.where("verdict is null").withColumns(dict(zip(("r1", "r2"), fingerprints(F.col("address")))))
    return {r.address: "allow" if r.score >= threshold else "block" for r in found.join(scores, ["r1", "r2"]).collect()}


def test_main_text_leaves_out_the_template(spark):
    page = "<nav>Menu</nav><div>Site name</div><p>{0} &amp;\n text</p><div class='cookie-notice'>OK?</div><p>Imprint</p>"
    pages = [(1, "http://a.b/1", page.format("One")), (2, "http://a.b/2", page.format("Two")), (3, None, None),
             (4, "http://c.d/", "<article><h1>T</h1><p>a<br>b<script>x</script></article><footer>f"), (5, "http://e.f/", "")]
    got = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {1: "One & text", 2: "Two & text", 3: "", 4: "T\n\na b", 5: ""}


def test_template_around_different_articles_is_left_out(spark):
    page = "<div>Site name</div><article><p>{}</article><p>Imprint</p>"
    loose = "<div>Shop</div><p>{}</p><p>{}</p>"
    pages = [(1, "http://a.b/1", page.format("One")), (2, "http://a.b/2", page.format("Two")),
             # The nearest path of /x/2 is /x/3, past a copy; of /y it is a page that shares less.
             (3, "http://c.d/w", loose.format("W", "Offers")), (4, "http://c.d/x/2", loose.format("X", "News")),
             (5, "http://c.d/x/21", loose.format("X", "News")), (6, "http://c.d/x/3", loose.format("Y", "News")),
             (7, "http://e.f/1", "<p>Same"), (8, "http://e.f/2", "<p>Same"),
             (9, "http://g.h/?id=1", loose.format("P", "Q")), (10, "http://g.h/?id=2", loose.format("R", "S"))]
    got = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {
        1: "One", 2: "Two", 3: "W\n\nOffers", 4: "X", 5: "X", 6: "Y", 7: "Same", 8: "Same", 9: "P\n\nQ", 10: "R\n\nS"}


def test_nearest_different_page_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = sorted({("h", f"/{rng.integers(4)}/{rng.integers(300):b}", int(rng.choice([1, 2, 3], p=[.9, .05, .05])))
                   for _ in range(900)} | {("one", "/", 1), ("one", "/a", 1)})
    got = main_text.nearest_others(spark.createDataFrame(rows, "host string, path string, page int")).collect()
    assert len(got) == sum(r[0] == "h" for r in rows) > 2 * main_text.NEAR
    for r in got:
        near = {p: len(os.path.commonprefix([r.path, p])) for h, p, c in rows if h == r.host and c != r.page}
        assert r.other != r.page and near[r.other_path] == max(near.values())


def test_only_skipped_elements_are_left_out():
    text = lambda html: [t for t, _ in main_text.Page(html).blocks]
    assert text('<body class="no-sidebar"><div class="content has-sidebar">a</div>') == ["a"]
    assert text('<body class="sidebar"><article class="comment">a</article><div id="sidebar">b</div>') == ["a"]
    assert text('<div><p class="notice">a<p>b</div><p class="notice">c<div>d</div>') == ["b", "d"]
    assert text('<ul><li class="ad">a<ul><li>b</ul>c<li>d</ul><ul><li class="ad">e</ul>f') == ["d", "f"]
    assert text('<dl><dt class="ad">a<dd>b</dl><table><tr class="ad"><td>c<tr><td class="ad">d<td>e</table>f') == ["b", "e", "f"]
    assert text("<head><title>a</title><body>b<nav><div>c</nav>d") == ["b", "d"]


def test_links_between_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 32))
    rows = np.concatenate([base, base[:15] + 0.15 * rng.standard_normal((15, 32)), base[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0, 0.0]]
    vectors = [*rows.tolist(), *odd]
    got = embedding_dedup.link_near_duplicates(spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()
    unit = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    links = {r.vec_id: r.n_links for r in got}
    assert [links[i] for i in range(len(rows))] == near.tolist()
    assert all(links[i] == 0 for i in range(len(rows), len(vectors)))
