"""Rating sessions and status times over streams, and the joins behind them. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from keyfold.operators.asof import latest_before
from keyfold.operators.neighbours import with_neighbour
from keyfold.session import scratch_path
from keyfold.streaming import sessions

DAY = 86_400


def plain_sessions(ratings):
    found = {}
    for user, movie, at in sorted(ratings, key=lambda r: (r[0], r[2])):
        own = found.setdefault(user, [])
        if not own or at - own[-1][1] >= 30 * DAY:
            own.append([at, at, 0, set()])
        own[-1][1] = at
        own[-1][2] += 1
        own[-1][3].add(movie)
    return sorted((user, a, b, n, len(m)) for user, own in found.items() for a, b, n, m in own)


def test_late_lines_extend_and_merge_sessions(spark):
    rng = random.Random(7)
    landing, checkpoint, output = (scratch_path(spark, n) for n in ("landing", "checkpoint", "output"))
    ratings = [(u, rng.randint(1, 5), (400 + 60 * batch + rng.randint(0, 59)) * DAY) for batch in range(6) for u in (1, 1, 1, 2, 3)]
    ratings[8:8] = [(1, 9, 350 * DAY)]
    ratings += [(1, 9, 10 * DAY), (2, 9, 420 * DAY), (3, 1, 445 * DAY), (4, 1, 450 * DAY), (1, 2, 430 * DAY), (1, 2, 460 * DAY)]
    for start in range(0, len(ratings), 9):
        lines = [(i, f"{u}\t{m} 3 {at}") for i, (u, m, at) in enumerate(ratings[start : start + 9])]
        spark.createDataFrame([*lines, (99, "bad line")], "line_id long, line string").coalesce(1).write.mode("append").parquet(landing)
        sessions.rating_sessions_stream(spark, landing, checkpoint, output, max_files_per_trigger=1).awaitTermination()
    found = sessions.rating_sessions(spark, output).withColumns({c: F.unix_seconds(c) for c in ("started_at", "ended_at")})
    assert sorted(map(tuple, found.collect())) == plain_sessions(ratings)
    assert sessions.late_ratings(spark, output).count() > 2


def test_each_line_is_read_once(spark):
    landing, checkpoint, output = (scratch_path(spark, n) for n in ("landing", "checkpoint", "output"))
    lines = [(i, f"{i % 3} {i % 5} 3 {(400 + i) * DAY}") for i in range(50)]
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(landing)
    query = sessions.rating_sessions_stream(spark, landing, checkpoint, output)
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(lines)


def test_latest_event_before_each_fact(spark):
    rng = random.Random(3)
    facts = [(k, t) for k in "ab" for t in rng.sample(range(40), 15)] + [("c", 5)]
    events = [(k, rng.randrange(40), rng.randrange(9)) for k in "abd" for _ in range(12)] + [("a", 7, None)]
    found = latest_before(
        spark.createDataFrame(facts, "k string, t int"), spark.createDataFrame(events, "k string, t int, v int"), "k", "t", ["v"], "event_t"
    )
    expected = []
    for k, t in facts:
        earlier = [(et, v is not None, v) for ek, et, v in events if ek == k and et < t]
        expected.append((k, t, *((max(earlier)[0], max(earlier)[2]) if earlier else (None, None))))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_neighbours_across_blocks(spark):
    rows = [(k, n // 10, n, n * n) for k in range(3) for n in (1, 2, 15, 37, 38, 39, 90)]
    table = spark.createDataFrame(rows, "k int, tens int, n int, v int")
    for after, shift in ((False, -1), (True, 1)):
        found = {(r.k, r.n): r.x for r in with_neighbour(table, "k", "tens", ["n"], "v", "x", after).collect()}
        own = [r for r in rows if r[0] == 1]
        for i, row in enumerate(own):
            there = 0 <= i + shift < len(own)
            assert found[(1, row[2])] == (own[i + shift][3] if there else None)
