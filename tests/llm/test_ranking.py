"""Ranked search against scores of every document, on invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pitpanel.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


@pytest.mark.parametrize("postings, block_terms", [(2_000_000, 1_000_000), (200, 30)])
def test_rankings_equal_full_scoring(spark, monkeypatch, postings, block_terms):
    monkeypatch.setattr(ranking, "INDEX_POSTINGS", postings)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["É", "été", "b.c", "A-1", "日本", "x", "y z", *(f"w{k}" for k in range(30))]) for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    texts += [texts[3]] * 40 + [None, "", "!?", "W1 " * 9000]
    docs = [(k * 7 % 1000, t, 1) for k, t in enumerate(texts)]
    items = [(1, "W1 w1, été?"), (2, "É é"), (3, texts[3]), (4, None), (5, "unseen"), (6, " ".join(texts[5:9])), (None, "w1"), (7, "w2"), (7, "w1 w2")]
    counted = [(i, terms(t)) for i, t, _ in docs]
    n, total, held = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    want = set()
    for item, text in items[:6] + items[8:]:
        scores = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, k in terms(text).items() if t in c)
            scores += [(-score, i)] * (score > 0)
        want |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)}
    # Rows that repeat an id and its text are found once.
    frame = spark.createDataFrame(docs + docs[3:4] * 12 + [(None, texts[3], 1)], "doc_id long, text string, score int").repartition(3)
    plain = spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in ranking.ranked_documents(plain, asked, block_terms=block_terms).collect()} == want
    found = [r.doc_id for r in ranking.ranked_documents(frame, asked, block_terms=block_terms).collect() if r.item_id == 3]
    assert len(found) == len(set(found)) == 10 and None not in found
    for some, queries in ((plain.where("false"), asked), (plain, asked.where("false"))):
        assert ranking.ranked_documents(some, queries).count() == 0
