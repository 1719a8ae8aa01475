"""SimHash fingerprints, links and groups against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
import xxhash

from keyfold.llm import simhash
from keyfold.llm.graph import components


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + width] for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64(b" ".join(r), seed=42).intdigest() for r in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(pairs, nodes):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            if (group[a], group[b]) != (low, low):
                group[a] = group[b] = low
                changed = True
    return group


@pytest.mark.parametrize("text", [None, "", " \t", "One", "one two", "a b c", "A b c a b c a b c", "É é\u00a0x \x0b y z", "w " * 5000])
def test_fingerprint(text):
    assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_links_join_what_near_pairs_join(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(400):  # chains and clusters of near values
        values.append(rng.choice(values) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 4))))
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = [(r.a, r.b) for r in simhash.links(rows).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in found)
    assert plain_groups(found, signed) == plain_groups(near, signed)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (3, 2), (2, 3), (3, 2)]
    found = {r.node: r.root for r in components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for e in edges for n in e}
    assert found == {n: g for n, g in plain_groups(edges, nodes).items() if n != 5}
    assert components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(9, text, "x"), (4, text.upper(), "y"), (5, text.replace("word7 ", "other "), None), (6, None, None), (2, "", "z"), (None, text, "n"), (9, text, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    groups = [(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(spark, frame).collect()]
    near = (simhash.fingerprint(rows[0][1].encode()) ^ simhash.fingerprint(rows[2][1].encode())).bit_count() <= 3
    assert sorted(groups, key=str) == sorted([(9, 4), (9, 4), (4, 4), (None, 4), (6, 2), (2, 2), (5, 4 if near else 5)], key=str)
    kept = simhash.one_of_each_group(spark, frame)
    assert kept.columns == frame.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["4", "2", "None"] + ([] if near else ["5"]))
    assert simhash.near_duplicate_groups(spark, frame.limit(0)).count() == 0


def test_repeated_ids_leave_one_row(spark):
    frame = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "e f g h")], "doc_id long, text string")
    assert sorted(simhash.one_of_each_group(spark, frame).collect()) == [(1, "a b c d"), (2, "e f g h")]
