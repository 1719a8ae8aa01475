"""Ids of words and their packing into sequences. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from keyfold.llm import packing, word_bpe
from keyfold.llm.wordpiece import vocabulary_path

TEXTS = [
    None, "", " \n", "Hello, World!", "it's THE dogs' 12,345.6 e.g.", "a<|endoftext|>b <|endoftext|>", "ΣΑΣ ΟΔΟΣ İstanbul ß",
    "é  x y a\x1cb", "字字 𝔘 ½ ²", "x" * 3000, "word, " * 5000, "\x85a b", "don't I'll 'S",
]


def test_ids_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary_path())
    rng = random.Random(5)
    mixed = ["".join(rng.choice([" ", "a", "B", "é", "Σ", "\n", "1", "'s", "!", ".", "́", "字"]) for _ in range(40)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(TEXTS + mixed)), "doc_id int, text string")
    for row in word_bpe.encode(spark, rows, ["doc_id", "text"], end=7).collect():
        assert row.ids == [*plain.encode(row.text or "", add_special_tokens=False).ids, 7]


def check(rows, pieces, capacity):
    """Every row comes back whole, and pieces lie gapless in sequences that hold no more than they can."""
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.piece, p.start, p.ids))
        sequences[p.sequence_id].append((p.offset, len(p.ids)))
    for doc_id, ids in rows:
        found = sorted(texts.pop(doc_id))
        assert [i for _, _, part in found for i in part] == (ids or [])
        assert [start for _, start, _ in found] == [n * capacity for n in range(len(found))]
        assert all(len(part) == capacity for _, _, part in found[:-1])
    assert not texts
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("at_once", [packing.IDS_AT_ONCE, 1000])
def test_packs_into_the_fewest_sequences(spark, monkeypatch, at_once):
    monkeypatch.setattr(packing, "IDS_AT_ONCE", at_once)
    rng = random.Random(3)
    sizes = [0, 1, 99, 100, 101, 200, 1234, *(rng.randint(1, 60) for _ in range(1500))]
    rows = [(i, [i] * n) for i, n in enumerate(sizes)] + [(-1, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, ids array<int>, offset string").repartition(5)
    found = check(rows, packing.pack(spark, table, 100).collect(), 100)
    least = -(-sum(sizes) // 100)
    assert found <= least * (1.01 if at_once > 1000 else 1.05)


def test_rows_that_no_sequence_can_share(spark, monkeypatch):
    monkeypatch.setattr(packing, "IDS_AT_ONCE", 500)
    rows = [(i, [i] * 60) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    assert check(rows, packing.pack(spark, table, 100).collect(), 100) == 200
    assert packing.pack(spark, table.limit(0), 100).count() == 0
    twice = table.limit(3).unionByName(table.limit(3))
    assert packing.pack(spark, twice, 100).count() == 6
