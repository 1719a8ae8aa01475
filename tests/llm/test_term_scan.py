"""The best texts for search items, against a plain computation. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from keyfold.llm import term_scan

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plainly(texts, items, k):
    counts = [(i, terms(t)) for i, t in texts]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in counts:
            spread = 12 * (75 + 25 * sum(c.values()) * n // total)
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + spread))
                for t, times in terms(text).items() if t in c
            )
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("item_bytes", [term_scan.ITEM_BYTES, 60])
def test_equals_a_plain_ranking(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(term_scan, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(term_scan, "SCORES_AT_ONCE", 20)
    rng = random.Random(4)
    words = ["the", "The", "a", "tree", "étoile", "x1", "under_score", "字", "ÉTOILE", "rare", "a.b", "trees"]
    texts = [(i, " ".join(rng.choices(words, [12 - n for n in range(12)], k=rng.randint(0, 30)))) for i in range(150)]
    texts += [(200, None), (201, ""), (202, "!?"), (203, "tree " * 20_000), *((n, "the tree") for n in range(300, 340))]
    items = [("q1", "the tree"), ("q2", "The the étoile"), ("q3", "nowhere"), ("q4", None), ("q5", "a b x1 rare"), ("q5", "a b x1 rare")]
    table = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, score int").repartition(4)
    found = term_scan.best_texts(spark, table, spark.createDataFrame(items, "item_id string, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == plainly(texts, items[:-1], 7)


def test_empty_tables(spark):
    texts = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert term_scan.best_texts(spark, texts.limit(0), items).count() == 0
    assert term_scan.best_texts(spark, texts, items.limit(0)).count() == 0
    assert term_scan.best_texts(spark, texts.unionByName(texts), items).count() == 2
