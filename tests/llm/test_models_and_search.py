"""The language model, ranked search and collocations against plain Python, on small
made-up texts with odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from txn_digest.llm import collocations, language_model, main_text, ranked_search

ODD = [(None, "a line without an id"), (1, None), (2, ""), (3, " \n\t\n"), (4, "É, é"), (4, "É, é")]
COLUMNS = "doc_id long, text string, lang string, score string"
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def table(spark, rows):
    """Rows with an extra column whose name an operator uses for its own results."""
    return spark.createDataFrame([(i, t, ("en", "fr", None)[(i or 0) % 3], "x") for i, t in rows], COLUMNS).repartition(3)


def prose(n, seed=3):
    rng = np.random.default_rng(seed)
    words = ["The", "café", "sat", "on", "red", "mats.", "a b;", "Zoë", "ran\n", "x1"]
    weights = np.arange(len(words), 0, -1) / 55
    return [(100 + i, " ".join(rng.choice(words, rng.integers(1, 60), p=weights))) for i in range(n)]


@pytest.mark.parametrize("frequent", [1 << 20, 4])
def test_plain_scores_are_exact_and_the_model_beats_them(spark, frequent, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(language_model, "SEGMENT_BLOCKS", 3 if frequent == 4 else 1024)
    rows = ODD + prose(200) + [(900 + i, "only here unseen unseen " + "one two three four five " * 5) for i in range(9)]
    seen = language_model.F.col("doc_id") % 7 != 2
    got = language_model.score_texts(table(spark, rows), seen, order=3, frequent=frequent).collect()
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    counts = Counter(w for i, t in rows if i is not None and i % 7 != 2 for w in tokens(t))
    total, base = counts.total(), counts.total() + len(counts) + 1
    expected = Counter((i, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
                        round(sum(math.log10((counts[w] + 1) / base) for w in tokens(t)), 6)) for i, t in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
    assert all(r.train_tokens == total and r.score < 0 for r in got)
    held = [r for r in got if r.doc_id and r.doc_id > 900 and r.doc_id % 7 == 2]
    assert held and all(r.score > r.base_score for r in held)


def test_filter_returns_counts_to_within_their_level():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    counts = np.arange(1, 20_001) % 50 + 1
    block = language_model.fill_block(language_model.pd.DataFrame(
        {"block": [0], "single": [True], "keys": [keys.tobytes()], "counts": [counts.astype(np.int64).tobytes()]}))
    segment = language_model.Segment(0, 1, block.to_dict("records"))
    exact = np.floor(np.log2(counts)) + 1
    found = segment.levels(keys)
    assert (found >= exact).all() and (found > exact).mean() < 0.05
    assert (segment.levels(mixed := language_model.mixed(keys)) > 0).mean() < 0.05 and len(mixed)


def ranked(docs, items, k=10):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    own = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(own), sum(c.total() for _, c in own)
    df = Counter(t for _, c in own for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in own:
            m = 25 + 75 * c.total() * n // length
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, times in Counter(terms(text)).items() if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("limits", [(1 << 18, 1 << 18, 64), (40, 3, 2)])
def test_ranks_equal_those_of_scoring_every_document(spark, limits, monkeypatch):
    for name, value in zip(("BLOCK_TERMS", "PACK_TERMS", "HELD_BLOCKS"), limits):
        monkeypatch.setattr(ranked_search, name, value)
    docs = ODD + prose(150) + [(500 + i, "Zoë ran; same text") for i in range(15)]
    items = [(1, "the red cafe, ran Zoë zoë"), (2, None), (3, "nothing known"), (4, "SAME text"), (5, "é x1")]
    index, n = ranked_search.build_index(table(spark, docs))
    found = ranked_search.search(index, n, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == ranked(docs, items)


def test_collocations_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 500)
    monkeypatch.setattr(collocations, "HELD_TOKENS", 300)
    docs, counts, total = ODD + prose(300), defaultdict(Counter), Counter()
    for i, text in docs:
        lang = ("en", "fr", "und")[(i or 0) % 3]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    expected = []
    for lang, own in counts.items():
        often, rows = {p: a for p, a in own.items() if len(p) > 1 and a >= 10}, []
        for p, a in often.items():
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                score, k = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        expected += [(lang, i, p.decode(), -a, left, right, total[lang], -s)
                     for i, (s, a, p, left, right) in enumerate(sorted(rows)[:20], 1)]
    got = collocations.find_collocations(table(spark, docs), top=20).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and expected


@pytest.mark.parametrize("rows", [[], ODD])
def test_empty_and_odd_tables(spark, rows):
    docs, items = table(spark, rows), spark.createDataFrame([], "item_id long, text string")
    assert language_model.score_texts(docs, language_model.F.lit(False)).count() == len(rows)
    assert ranked_search.search(*ranked_search.build_index(docs), items).count() == 0
    some = spark.createDataFrame([(1, "a line"), (1, "a line"), (None, "id")], "item_id long, text string")
    assert ranked_search.search(*ranked_search.build_index(docs), some).count() == 0
    assert collocations.find_collocations(docs).count() == 0


def test_long_pages_are_compared_in_parts(monkeypatch):
    rng = np.random.default_rng(1)
    pages = [[str(x) for x in rng.integers(0, 9, n)] for n in (60, 75)]
    whole = main_text.common_lines(*pages)
    monkeypatch.setattr(main_text, "HELD_BITS", 50)
    parts = main_text.common_lines(*pages)
    rest = iter(pages[1])
    assert len(parts) == len(whole) and all(pages[0][i] in rest for i in parts)


def test_marked_sections_and_comments_leave_the_rest_of_a_page():
    html = "<article><![foo[bar]]><p>Kept</p><![if IE]><p>too</p><div class='comments-area'>reader</div></article>"
    assert [text for text, _ in main_text.Page(html).blocks] == ["Kept", "too"]


def test_texts_are_scored_where_their_last_grams_are_looked_up(spark):
    texts = spark.createDataFrame([("one two three",), ("one two",)], "text string")
    filled = language_model.count_grams(texts, 2, 1).groupBy("block").applyInPandas(
        language_model.fill_block, "block long, bits binary, words binary, n binary, n_words long, n_tokens long")
    rows, last = language_model.with_levels(texts, filled, 2, 1)
    assert "ArrowEvalPython" not in rows._jdf.queryExecution().executedPlan().toString()
    found = language_model.text_levels(last.value, 2, ["one two"], [None])[0]
    assert found.tolist() == [2, 2, 2, 2, 2, 2, 1]
