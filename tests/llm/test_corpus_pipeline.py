"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_different_documents_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in ("oak", "elm", "ash", "fir", "yew")]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[3]),
            (None, texts[4]), (8, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])])
