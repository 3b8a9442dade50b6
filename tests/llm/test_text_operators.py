"""Corpus operators against plain Python, on small made-up texts with odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from txn_digest.llm import decontaminate, line_dedup, personal_data, quality, repeats, simhash

LONG = " ".join(f"word{i}" for i in range(60))
ODD = [(None, "a line without an id"), (1, None), (2, ""), (3, " \n\t\n"), (4, "É"), (4, "É")]
SCHEMA = "doc_id long, text string"


def table(spark, rows):
    """Rows with an extra column whose name an operator uses for its own results."""
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA + ", n_words string")
    return docs.repartition(3)


def test_shared_lines_stay_in_the_smallest_id(spark):
    rows = ODD + [(7, "Shared Line Here\nown"), (9, "  shared line here\r\nshort\nother"), (8, "short\nÉshared line here")]
    got = {(r.doc_id, r.text, r.n_dropped) for r in line_dedup.drop_shared_lines(table(spark, rows)).collect()}
    assert (7, "Shared Line Here\nown", 0) in got
    assert (9, "short\nother", 1) in got
    assert (8, "short\nÉshared line here", 0) in got
    assert (1, "", 0) in got and (None, "a line without an id", 0) in got


def test_benchmark_words_are_found_wherever_windows_occur(spark):
    item = LONG.split()[:20]
    rows = ODD + [(10, "x " + " ".join(item[2:17]) + " y"), (11, " ".join(item[:12])), (12, "tiny Item"), (13, LONG)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "tiny item"), (3, None), (None, "x y")], "item_id long, text string")
    found = decontaminate.find_benchmark_text(table(spark, rows), items).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found}
    assert got[10] == (17, 15, [1]) and got[11] == (12, 0, []) and got[12] == (2, 2, [2])
    assert got[13] == (60, 20, [1]) and got[1] == (0, 0, []) and len(found) == len(rows)


def test_near_phrases_are_found_within_the_slop(spark):
    words = LONG.split()[:13]
    moved = words[:6] + ["extra"] + words[6:]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = table(spark, [(1, " ".join(moved)), (2, " ".join(w for w in words for _ in range(3)) + " " + " ".join(words))])
    got = {r.doc_id: r for r in decontaminate.find_benchmark_text(docs, items, slop=2).collect()}
    assert not got[1].phrases and got[2].phrases[0].start == 39


def test_changed_passages_are_near_but_not_exact(spark):
    words = LONG.split()[:13]
    common = [w for w in words if w not in ("word10", "word11")]  # leaves these two as the rarest
    texts = [words[:4] + ["extra"] + words[4:], words[:5] + ["other"] + words[6:], ["none"] * 10 + words[10:12] + ["none"],
             words, common[::-1] * 2]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = table(spark, [(i, " ".join(["lead", *t])) for i, t in enumerate(texts)])
    found = {r.doc_id: r for r in decontaminate.find_benchmark_text(docs, items, slop=2).collect()}
    assert [bool(found[i].nearby) for i in range(5)] == [True, True, False, False, False]
    assert [found[i].n_hit for i in range(5)] == [0, 0, 0, 13, 0]
    assert not any(r.nearby for r in decontaminate.find_benchmark_text(docs, items).collect())


def test_personal_data_has_the_positions_that_plain_patterns_give(spark):
    # Made-up addresses and numbers; the card number is a public test value.
    text = "é a.b%c@d.e_f@g.hi 4111 1111-1111 1111, 10.0.0.256 10.0.0.25.1.2.3.4 +1 (555) 010-0000 😀 x@y.z"
    found = personal_data.find_personal_data(table(spark, ODD + [(5, text)])).where("doc_id = 5").first()
    got = {(s.kind, text[s.start:s.stop]) for s in found.spans}
    assert got == {("email", "a.b%c@d.e"), ("email", "_f@g.hi"), ("email", "x@y.z"), ("card", "4111 1111-1111 1111"),
                   ("ip", "10.0.0.25"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 010-0000")}
    assert found.text.startswith("é <email><email> <card>, 10.0.0.256 <ip>.<ip> <phone>")


def test_overlapping_values_leave_nothing_readable(spark):
    # A made-up address that runs into a public test card number.
    docs = spark.createDataFrame([(1, "to me@x.com-4111 1111 1111 1111 now", "x")], SCHEMA + ", found string")
    found = personal_data.find_personal_data(docs).first()
    assert found.text == "to <email> now" and found.found == "x"


def test_words_that_always_come_with_a_value_disclose_it(spark):
    # Made-up correspondence of an invented person.
    rows = [(i, f"{w} please write to Zebulon at zeb@example.com about {w}") for i, w in
            enumerate(("grain", "roofs", "boats", "lamps"))] + [(i, "please write about something " * 5) for i in range(10, 90)]
    found = personal_data.find_personal_data(table(spark, rows))
    words = {r.text for r in found.where("doc_id < 10").collect()}
    assert all("Zebulon" not in t and "<email>" in t and "please" in t for t in words)
    assert found.where("doc_id >= 10 and size(spans) > 0").count() == 0


def test_names_of_any_length_disclose_several_values_at_once(spark):
    # Made-up contact lines of invented people.
    rows = [(i, f"{w} ask Zebulon, Kim, 王明 or zeb42: zeb@example.com, +1 555 010 0000, 10.0.0.25 {w}x Akim") for i, w in
            enumerate(("grain", "roofs", "boats", "lamps"))] + [(i, "ask akim or x " * 9) for i in range(10, 90)]
    found = personal_data.find_personal_data(table(spark, rows)).where("doc_id < 10").collect()
    for r in found:
        terms = {rows[r.doc_id][1][s.start:s.stop] for s in r.spans if s.kind not in personal_data.KINDS}
        assert terms == {"Zebulon", "Kim", "王明", "zeb42"}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    rows = ODD + [(20, LONG), (21, LONG), (22, "One two three"), (23, "one TWO\u00a0three four five six")]
    marked = simhash.with_fingerprints(table(spark, rows))
    for r in marked.collect():
        assert r.fingerprint % (1 << 64) == plain_fingerprint(r.text)
    got = {r.doc_id: r.component_id for r in simhash.group_near_copies(marked).collect()}
    assert (got[20], got[21], got[1], got[2], got[3]) == (20, 20, 1, 1, 1)


def test_links_of_up_to_four_bits_join_groups(spark):
    rng = np.random.default_rng(5)
    prints = [int(x) for x in rng.integers(-2**63, 2**63 - 1, 60)]
    for base in prints[:20]:
        for bits in (1, 2, 3, 4, 5):
            flips = sum(1 << int(b) for b in rng.choice(63, bits, replace=False))
            prints.append(base ^ flips)
    docs = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    groups = {i: i for i in range(len(prints))}
    for _ in prints:
        for a, x in enumerate(prints):
            groups[a] = min(groups[b] for b, y in enumerate(prints) if ((x ^ y) % (1 << 64)).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in simhash.group_near_copies(docs).collect()} == groups


def test_repeated_bytes_are_removed_everywhere(spark):
    rng = np.random.default_rng(2)
    part = ["".join(rng.choice(list("abcdé \n"), 90)) for _ in range(8)]
    rows = ODD + [(30, part[0] + part[1] + part[2]), (31, part[3] + part[1] + part[2][:20]), (32, part[4] + part[4]),
                  (33, "ab" * 60), (34, part[5]), (35, part[5]), (36, part[6][:70] + part[7])]
    length = 40
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    expected = Counter()
    for i, t in texts:
        gone = {k + j for k in range(len(t) - length + 1) if seen[t[k:k + length]] > 1 for j in range(length)}
        expected[i, bytes(b for k, b in enumerate(t) if k not in gone)] += 1
    got = repeats.remove_repeats(table(spark, rows), length).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == expected


def test_quality_learns_from_reviews_what_no_heuristic_sees(spark):
    rng = np.random.default_rng(1)
    vocabulary = [f"{a}{b}" for a in "klmnprst" for b in ("ato", "eri", "ula", "iso")]
    # "vexo..." stands for abuse in a language without a word list; the texts are made up.
    rows = [(i, " ".join(rng.choice(vocabulary, 40)) + (f" vexo{rng.choice(vocabulary)}" if i % 4 == 0 else ""))
            for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    docs = table(spark, rows + ODD)
    scored = quality.with_badness(docs, quality.train(docs, labels)).where("doc_id >= 200").collect()
    assert np.mean([(r.badness > 0) == (r.doc_id % 4 == 0) for r in scored]) > 0.97


@pytest.mark.parametrize("rows", [[], ODD])
def test_empty_and_odd_tables(spark, rows):
    docs = table(spark, rows)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality.with_badness(docs, quality.train(docs, none)).where("badness > 0").count() == 0
    assert decontaminate.find_benchmark_text(docs, items).count() == len(rows)
    assert repeats.remove_repeats(docs).count() == len(rows)
    assert personal_data.find_personal_data(docs).count() == len(rows)
    assert simhash.group_near_copies(simhash.with_fingerprints(docs)).count() == len(rows)
