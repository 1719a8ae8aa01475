"""Language, toxicity, licences, URLs and benchmark items. All texts, labels and URLs are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import decontamination, language, licenses, toxicity, urls


def documents(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def test_best_paths_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(100):
        lengths = rng.integers(0, 6, 4)
        scores, ends = rng.normal(0, 3, (lengths.sum(), 3)).astype(np.float32), np.cumsum(lengths)
        found = language.best_paths(scores, ends, 2.0)
        for n, end in zip(lengths, ends):
            def total(path, start=end - n):
                changes = sum(a != b for a, b in zip(path, path[1:]))
                return sum(scores[start + i, c] for i, c in enumerate(path)) - 2 * changes

            best = max(map(total, itertools.product(range(3), repeat=int(n))))
            assert total(found[end - n : end]) == pytest.approx(best, abs=1e-4)


def test_language_accuracy_on_held_out_documents(spark, medium):
    rows = documents(spark, medium).withColumn("held_out", F.col("doc_id") % 4 == 0)
    model = language.train(rows.where("not held_out"))
    found = language.label(spark, rows.where("held_out"), model, ["lang"])
    assert found.agg(F.avg((F.col("lang") == F.col("language")).cast("int"))).first()[0] > 0.95


def test_languages_of_odd_texts(spark):
    english, russian = "the quick brown fox jumps over the lazy dog " * 3, "съешь ещё этих мягких французских булок да выпей чаю " * 3
    german = "zwölf boxkämpfer jagen viktor quer über den großen sylter deich " * 3
    known = [(english, "en"), (russian, "ru"), (german, "de"), (None, "fr"), ("text", None)]
    model = language.train(spark.createDataFrame(known, "text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    texts = [None, "", "12 !? \U0001f600", english + german, "булок", "the " * 30_000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, share string")
    found = {r.id: r for r in language.label(spark, rows, model, ["id", "share"]).collect()}
    assert [found[i].language for i in range(3)] == ["und"] * 3 and found[0].share == 0
    assert found[3].span_languages == ["en", "de"] and sum(found[3].span_words) == len((english + german).split())
    assert (found[4].language, found[4].share, found[5].language) == ("ru", 1.0, "en")
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.language for r in language.label(spark, rows, nothing, ["id"]).collect()} == {"und"}


def test_pairs_of_terms_can_outweigh_single_ones():
    # Neither word alone is toxic, both together are.
    rows = [toxicity.terms(t) for t in [b"insult", b"group", b"insult group", b"plain"] * 50]
    labels = np.array([0, 0, 1, 0] * 50)
    model = toxicity.fit(rows, labels)
    assert ((model.scores(rows) >= 0.5) == labels).all()


def test_pairs_of_terms_without_an_effect_alone_are_learned():
    # Either term is in half of the texts of both labels; only together they are toxic. Other words are noise.
    def sample(seed):
        noise = np.random.default_rng(seed).integers(0, 3000, (2000, 30))
        ends = ["insult group", "slur", "insult", "group"] * 500
        return [toxicity.terms(" ".join([*(f"w{n}" for n in own), end]).encode()) for own, end in zip(noise, ends)]

    labels = np.array([1, 1, 0, 0] * 500)
    model = toxicity.fit(sample(1), labels)
    assert ((model.scores(sample(2)) >= 0.5) == labels).mean() > 0.98


def test_rare_terms_of_one_label_count():
    # A tenth of the toxic texts holds the rare term and no other that is toxic.
    texts = [b"plain words", b"plain words insult"] * 90 + [b"plain words", b"plain words slur"] * 10
    model = toxicity.fit([toxicity.terms(t) for t in texts], np.array([0, 1] * 100))
    clean, toxic = model.scores([toxicity.terms(t) for t in texts[-2:]])
    assert clean < 0.5 < toxic


def test_toxicity_on_held_out_and_odd_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows, labels = documents(spark, folder), spark.read.parquet(os.path.join(folder, "labels.parquet"))
    model = toxicity.train(rows.where("doc_id % 5 != 0"), labels)
    scores = toxicity.score(spark, rows.where("doc_id % 5 = 0"), model, ["doc_id"]).join(labels, "doc_id")
    right = (F.col("score") >= 0.5) == (F.col("toxic") == 1)
    assert scores.agg(F.avg(right.cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "\0"), (4, "word " * 50_000)], "doc_id int, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.score(spark, odd, model, ["doc_id"]).collect())
    untrained = toxicity.train(rows.limit(0), labels)
    assert toxicity.score(spark, odd, untrained, ["doc_id"]).count() == 4


def test_licences_with_changes_and_repeats(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this nice software"
    texts = [
        None, "", "cc by", "CC-BY-NC cc by nc", "Under the MIT License. under the mit license", "ünder the mit license",
        f"x {notice} y", "word " * 20_000 + "apache license, version 2", "under the mit  \n license under",
    ]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    found = {r.doc_id: r for r in licenses.find_licenses(spark, rows).collect()}
    places = {i: [(s.label, s.first_word) for s in r.spans] for i, r in found.items()}
    assert places == {
        0: [], 1: [], 2: [], 3: [("cc-by-nc", 0), ("cc-by-nc", 3)], 4: [("mit", 0), ("mit", 4)], 5: [],
        6: [("mit", 1)], 7: [("apache-2", 20_000)], 8: [("mit", 0)],
    }
    assert found[7].n_words == 20_004 and not found[6].spans[0].phrase
    assert licenses.find_licenses(spark, rows.limit(0)).count() == 0


def test_url_rules_and_model(spark):
    cases = {
        None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.COM/en/x?y#z": ("a.example.com", "/en/x", "example.com/en/"),
        "https://example.com/en/": ("example.com", "/en/", "example.com/en/"), "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/"), "http://x.com": ("x.com", "", None), "http://com?/": ("com", "", None),
        "http://x.org/a\nb": ("x.org", "/a\nb", None), "": ("", "", None), "a://b://c/d": ("b:", "//c/d", None),
    }
    rules = [urls.Rule("allow", "com"), urls.Rule("block", "example.com", "/en/"), urls.Rule("allow", "www.example.com", "/en/")]
    rows = spark.createDataFrame([(u, 1) for u in cases], "url string, rule int")
    found = {r.url: (r.host, r.path, r.rule) for r in urls.judge(spark, rows, rules, urls.train(), ["url", "rule"]).collect()}
    assert found == cases


def test_url_model_on_new_urls():
    model = urls.train()
    assert model.score(b"lucky-casino.example", b"/bonus") > 0.5 > model.score(b"www.library.example", b"/en/books")


def test_benchmark_items_in_texts(spark):
    item = "Which river runs through the old town of Norwick? The slow and muddy Alder river runs there."
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short one")], "item_id int, text string")
    filler = " ".join(f"filler{i}" for i in range(500))
    texts = [None, "", f"{filler} {item.upper()} {filler}", item.split("?")[0], f"{filler} {item.replace('muddy', 'brown')}", filler, "a short one"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, score string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark, rows, items).collect()}
    assert found == {(2, 1), (4, 1), (6, 4)}
    kept = decontamination.without_leaks(spark, rows, items)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == {0, 1, 3, 5}
    assert decontamination.find_leaks(spark, rows, items.limit(0)).count() == 0
    assert decontamination.without_leaks(spark, rows.limit(0), items).count() == 0


@pytest.mark.parametrize("item", [
    "The slow and muddy Alder river runs through the old town of Norwick and turns three mills. It floods yearly.",
    "Which slow and muddy river runs through the old town of Norwick and turns its three mills? The Alder.",
])
def test_items_with_a_word_or_two_missing_or_changed_are_found(item):
    index, words = decontamination.ItemIndex([(1, item.encode())], 0.6, 0.6), item.split()
    shortened = [words[:-1], words[:-2], words[1:], words[2:]]
    changed = [[*words[:i], "other", *words[i + 1 :]] for i in range(len(words))]
    for left in shortened + changed:
        assert index.leaks(" ".join(["before", *left, "after"]).encode()), left
    for half in (words[: len(words) // 2], words[len(words) // 2 :]):
        assert not index.leaks(" ".join(half).encode())


def test_planted_items_are_found_and_clean_documents_left_alone(spark, medium):
    rows, items = documents(spark, medium), spark.read.parquet(os.path.join(medium, "benchmark.parquet"))
    texts = [(r.item_id, r.text) for r in items.collect()]
    expected = {(r.doc_id, i) for r in rows.collect() for i, t in texts if t in r.text}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark, rows, items).collect()} == expected


def plain_leaks(texts, items, threshold=0.6, overlap=0.6):
    """Every item against every passage of every text, without an index."""
    words = {i: decontamination.words_of(t) for i, t in items}
    held = Counter(w for found in words.values() for w in set(found))
    rarity = {w: math.log(1 + (len(items) - n + 0.5) / (n + 0.5)) for w, n in held.items()}
    found = set()
    for text_id, text in texts:
        own = decontamination.words_of(text)
        for i, item in items:
            counts, step = Counter(words[i]), 1 << (len(words[i]) - 1).bit_length()
            scores = {w: rarity[w] * n / (n + decontamination.SATURATION) for w, n in counts.items()}
            for start in range(0, len(own), step):
                passage = own[start : start + 2 * step]
                if sum(scores[w] for w in scores.keys() & set(passage)) < threshold * sum(scores.values()) - 1e-9:
                    continue
                parts = decontamination.Item(i, words[i], decontamination.question_words(item), {}).overlap(passage, 3)
                if min(parts) >= overlap:
                    found.add((text_id, i))
    return found


def test_leaks_equal_a_search_without_an_index(monkeypatch, spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(60)]

    def some(n):
        return rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=n)

    items = [(i, " ".join(some(rng.choice([5, 9, 16, 17, 40])))) for i in range(60)]
    texts = [(None, None), (-1, "")]
    for n in range(150):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append((n, " ".join([*some(rng.randint(0, 80)), *words[rng.randint(0, 3) :], *some(rng.randint(0, 80))])))
    expected = plain_leaks([(i, (t or "").encode()) for i, t in texts], [(i, t.encode()) for i, t in items])
    rows = spark.createDataFrame([*texts, texts[5]], "doc_id int, text string")
    table = spark.createDataFrame([*items, items[3]], "item_id int, text string")
    for size in (decontamination.INDEX_BYTES, 1000):
        monkeypatch.setattr(decontamination, "INDEX_BYTES", size)
        found = decontamination.find_leaks(spark, rows, table).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 50


def test_other_items_change_nothing_but_rarity():
    item = "The slow and muddy Alder river runs through the old town of Norwick and turns three mills. It floods yearly."
    words = item.split()
    scattered = " ".join(x for n in range(0, 20, 5) for x in [*words[n : n + 5], *["filler"] * 300])
    others = [(i, b" ".join(b"x%d" % (i * k % 977) for k in range(1, 20 if i else 2000))) for i in range(3000)]
    for more in ([], others[:1], others):
        index = decontamination.ItemIndex([("own", item.encode()), *more], 0.6, 0.6)
        assert [x[0] for x in index.leaks(f"before {item} after".encode())] == ["own"]
        assert not index.leaks(scattered.encode())


def test_number_signs_are_no_letters(spark, medium):
    model = language.train(documents(spark, medium))
    rows = spark.createDataFrame([("½ 5² Ⅳ",), ("½ the",)], "text string")
    assert [r.language for r in language.label(spark, rows, model, []).collect()][0] == "und"


def test_labels_of_documents_outside_training_play_no_part(spark):
    rows = spark.createDataFrame([(i, f"text {i % 7} {'bad' if i % 3 == 0 else 'good'}") for i in range(600)], "doc_id int, text string")
    own = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id int, toxic int")
    others = spark.createDataFrame([(i, 1) for i in range(1000, 4000)], "doc_id int, toxic int")
    scores = []
    for labels in (own, own.unionByName(others)):
        model = toxicity.train(rows, labels, most_texts=100)
        scores.append([r.score for r in toxicity.score(spark, rows, model, ["doc_id"]).orderBy("doc_id").collect()])
    assert scores[0] == scores[1]
