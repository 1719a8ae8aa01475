"""The trie of conversations and sums along lists, against plain computations. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from keyfold.llm import prefix_trie
from keyfold.llm.list_ranking import sums_before


def plainly(turns, ids):
    sequences = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        if conv is not None:
            sequences.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, found in sequences.items():
        path = tuple(x[2:] for x in sorted(found))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    below = defaultdict(lambda: [0, 0, 0])
    for path, convs in members.items():
        saved = (len(convs) - 1) * len(path[-1][1].split()) if path else 0
        leaf = not any(len(p) == len(path) + 1 and p[:-1] == path for p in members)
        for depth in range(len(path) + 1):
            below[path[:depth]][0] += leaf
            below[path[:depth]][1] += saved
        if path:
            below[path[:-1]][2] += 1
    return sorted(
        (min(c), len(p), min(members[p[:-1]]) if p else -1, len(c), below[p][2], *below[p][:2],
         hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest() if ends[p] else None)
        for p, c in members.items()
    )


def found(spark, turns, ids, **options):
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(3)
    trie = prefix_trie.build(spark, table, spark.createDataFrame([(i,) for i in ids], "conv_id long"), **options)
    rows = trie.nodes.join(prefix_trie.digests_of_ends(spark, trie), "node", "left").drop("node").collect()
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in rows)


def test_equals_a_plain_trie(spark):
    rng = random.Random(1)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "yes or no", "", None])) for c in range(60) for t in range(rng.randint(0, 6))]
    turns += [(70, n, "user", f"long {n // 2}") for n in range(300)]  # one conversation holds most turns
    turns += [(c, 0, "user", "the same  greeting") for c in range(100, 180)]  # and one turn most conversations
    turns += [(71, None, "user", "hi"), (71, 0, "user", "hi"), (71, 0, "user", "hi"), (None, 0, "user", "hi")]
    ids = [5, 500, 501]
    assert found(spark, turns, ids, walked=20) == plainly(turns, ids)


def test_few_or_no_conversations(spark):
    assert found(spark, [], []) == []
    assert found(spark, [], [3]) == plainly([], [3])
    assert found(spark, [(1, None, None, None)], []) == plainly([(1, None, None, None)], [])


def test_sums_along_several_lists(spark):
    rng = random.Random(2)
    ids = rng.sample(range(10_000), 800)
    lists = [ids[:500], ids[500:799], ids[799:]]
    links = [(a, b, a, 1) for each in lists for a, b in zip(each, [*each[1:], None])]
    table = spark.createDataFrame(links, "id long, next long, weight long, one long")
    expected = {i: (sum(each[:n]), n) for each in lists for n, i in enumerate(each)}
    assert {r[0]: (r[1], r[2]) for r in sums_before(spark, table, ["weight", "one"], walked=50).collect()} == expected
