"""Token ids, decoding, word pieces and language-model scores. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import bpe, maxent, wordpiece

TEXTS = [
    None, "", " ", "  a  b ", "x \n\n y\t", "!\x1c!a\x1fb", "it's 'dog ''s 12,345.6", "<|endoftext|>", "foo  <|endoftext|> bar",
    "Zoë \u00a0 \u2003x \U0001f600\U0001f600", "a" * 5000, "word " * 3000, "ß\u0301 \x85 y", "\r\n\r\n  end  ",
]


def test_ids_equal_the_tokenizers_library_and_decode_to_the_text(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(bpe.tokenizer_path())
    rng = random.Random(2)
    mixed = ["".join(rng.choice([" ", "a", "B", "é", "\n", "1", "'s", "!", "\u3000", "字"]) for _ in range(30)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(TEXTS + mixed)), "doc_id int, text string").withColumn("decoded", F.lit(1))
    found = bpe.decode(spark, bpe.encode(spark, rows, ["doc_id", "text"])).collect()
    assert len(found) == len(TEXTS + mixed)
    for row in found:
        assert row.ids == plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "") == plain.decode(row.ids, skip_special_tokens=False)
    assert bpe.encode(spark, rows.limit(0), ["doc_id"]).count() == 0


def test_a_vocabulary_out_of_merge_order_is_refused():
    with pytest.raises(ValueError):
        bpe.check_merge_order({"vocab": {"ab": 1, "cd": 0}, "merges": ["a b", "c d"]})


def greedy(symbols, pieces):
    count = 0
    while symbols:
        length = next((n for n in range(len(symbols), 0, -1) if symbols[:n] in pieces), 0)
        if not length:
            return 1
        symbols, count = symbols[length:], count + 1
    return count


def test_automaton_counts_as_greedy_matching_does():
    rng = random.Random(3)
    for _ in range(3000):
        pieces = {
            (*(rng.randrange(97, 100) for _ in range(rng.randint(0, 3))), rng.randrange(97, 100) + rng.choice([0, 256]))
            for _ in range(rng.randint(1, 9))
        }
        word = bytes(rng.randrange(97, 100) for _ in range(rng.randint(1, 8)))
        assert wordpiece.build(sorted(pieces)).count(word) == greedy((*word[:-1], word[-1] + 256), pieces)


def test_word_pieces_of_odd_texts(spark):
    pieces = set(wordpiece.read_pieces(wordpiece.vocabulary_path()))
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "n_pieces int, text string").withColumn("doc_id", F.col("n_pieces"))
    found = {r.doc_id: r.n_pieces for r in wordpiece.count_pieces(spark, rows, ["doc_id", "n_pieces"]).collect()}
    for i, text in enumerate(TEXTS):
        words = [w.encode() for w in wordpiece.WORDS.findall((text or "").lower())]
        assert found[i] == sum(greedy((*w[:-1], w[-1] + 256), pieces) for w in words)


def test_scores_of_odd_texts_follow_the_counts(spark):
    texts = [("a b a", False), ("A\tb", True), (None, True), ("", False), ("new words", True), ("b b b", False), ("a b a", False)]
    rows = spark.createDataFrame([(i % 5, t, h, "x") for i, (t, h) in enumerate(texts)], "doc_id int, text string, held_out boolean, score string")
    found = maxent.score_texts(spark, rows, "held_out").collect()
    counts = Counter(t for text, held in texts if not held for t in maxent.tokens(text and text.encode()))
    total, distinct = sum(counts.values()), len(counts)
    expected = []
    for i, (text, held) in enumerate(texts):
        own = maxent.tokens(text and text.encode())
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        expected.append((i % 5, held, len(own), sum(counts[t] > 0 for t in own), total, round(base, 9)))
    assert sorted((*r[:5], round(r.base_score, 9)) for r in found) == sorted(expected)
    assert all(r.score < 0 for r in found)
    assert maxent.score_texts(spark, rows.limit(0), "held_out").count() == 0


def test_the_model_beats_token_shares_on_held_out_texts(spark, medium):
    rows = spark.read.parquet(os.path.join(medium, "documents.parquet")).withColumn("held_out", F.col("doc_id") % 5 == 0)
    sums = maxent.score_texts(spark, rows, "held_out").where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert sums[1] > sums[0]


def random_model():
    """A model with made-up weights, and a code for each symbol."""
    singles, groups = np.arange(maxent.SHARED_CODES), np.arange(maxent.SHARED_CODES) // maxent.CODES_PER_GROUP
    symbols, rng = np.concatenate([singles % maxent.SINGLE, maxent.SINGLE + groups]), np.random.default_rng(4)
    model = maxent.Model(symbols.astype(np.uint16), rng.uniform(1, 100, maxent.SYMBOLS), 1 << 12)
    model.weights += rng.normal(0, 1, model.weights.shape).astype(np.float32)
    return model, np.unique(symbols, return_index=True)[1].astype(np.uint16)


def test_probabilities_of_all_symbols_add_up_to_one():
    model, every = random_model()
    texts = [np.array([5, 9, last], np.uint16).tobytes() for last in every]
    total = sum(np.exp(model.log_probabilities(codes, ends)[ends]).sum() for codes, ends in maxent.text_batches(texts))
    assert len(every) == maxent.SYMBOLS and total == pytest.approx(1, abs=1e-4)


def test_the_score_of_a_text_equals_a_plain_computation():
    model, _ = random_model()
    texts = [np.array(t, np.uint16) for t in ([7, 0], [3, 40_000, 3, 2000, 0], [0], [65_535, 0])]
    codes, ends = next(maxent.text_batches([t.tobytes() for t in texts]))
    found = np.add.reduceat(model.log_probabilities(codes, ends), [0, *(ends[:-1] + 1)])
    for text, score in zip(texts, found):
        expected = 0.0
        for known, (place, choice, rows) in zip(model.known, model.features(text, np.array([len(text) - 1]))):
            for i in range(len(text)):
                sums = [known[place[i]][c] + sum(model.weights[r[i]][c] for r in rows) for c in range(maxent.CHOICES)]
                expected += sums[choice[i]] - math.log(sum(math.exp(x) for x in sums))
        assert score == pytest.approx(expected, abs=1e-3)


def test_word_pairs_are_learned(spark):
    # Made-up texts in which "new" comes before "york" only, while "yarn" is as frequent.
    rng = random.Random(1)
    fillers = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(fillers, k=4) + ["new", "york"] + rng.choices(fillers, k=4) + ["yarn"] + rng.choices(fillers, k=4)) for _ in range(2000)]
    rows = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)] + [(-1, "new york", True), (-2, "new yarn", True)], "doc_id int, text string, held_out boolean")
    found = {r.doc_id: r for r in maxent.score_texts(spark, rows.repartition(4), "held_out").where("held_out").collect()}
    assert found[-1].base_score == pytest.approx(found[-2].base_score)
    assert found[-1].score > found[-2].score + 1


def test_more_training_texts_give_better_scores(spark, medium):
    rows = spark.read.parquet(os.path.join(medium, "documents.parquet")).withColumn("held_out", F.col("doc_id") % 5 == 0)
    few = rows.where("held_out OR doc_id % 5 = 1 AND doc_id % 4 = 1")
    gains = [maxent.score_texts(spark, r, "held_out").where("held_out").agg(F.sum(F.col("score") - F.col("base_score"))).first()[0] for r in (few, rows)]
    assert gains[1] > max(0, gains[0])
