"""Spark parse rules against plain Python versions of the same rules, on seeded random lines."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from keyfold.functions.text import words
from keyfold.operators.latest import latest_per_key
from keyfold.operators.ranking import top_k
from keyfold.sources import parsers

PIECES = ["12", "-3", "+7", " 4", "5 ", "0.10", "1e3", "3,50", "NaN", "n/a", "", " ", "\t", "x.y", "é", "東", "\r", ",", "|"]


def random_lines(seed: int, n: int = 400) -> list[str]:
    rng = random.Random(seed)
    lines = []
    for _ in range(n):
        parts = [rng.choice(PIECES) for _ in range(rng.randint(0, 6))]
        sep = rng.choice([",", " ", "\t", "  ", "|"])
        line = sep.join(parts)
        if rng.random() < 0.3:
            line += "\r"
        lines.append(line)
    return lines


def frame(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")


def py_drop_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


INT = re.compile(r"[ \t]*[+-]?[0-9]+[ \t]*")
NUM = re.compile(r"[ \t]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t]*")


def py_int(text):
    if text is None or not INT.fullmatch(text):
        return None
    value = int(text.strip(" \t"))
    return value if -(2**63) <= value < 2**63 else None


def test_tokeniser_matches_python(spark):
    lines = random_lines(1)
    got = Counter(r.w for r in frame(spark, lines).select(F.explode(words("line")).alias("w")).collect())
    want = Counter(w for line in lines for w in py_drop_cr(line).replace(".", "").split(" "))
    assert got == want


def test_order_parse_matches_python(spark):
    lines = random_lines(2)
    got = {r.line_id: (r.customer_id, r.item_id, r.amount) for r in parsers.parse_order_lines(frame(spark, lines)).collect()}
    want = {}
    for i, line in enumerate(lines):
        f = py_drop_cr(line).split(",")
        if len(f) >= 3 and NUM.fullmatch(f[2]):
            want[i] = (f[0], f[1], float(f[2].strip(" \t")))
    assert got == want


def test_people_parse_matches_python(spark):
    lines = random_lines(3)
    got = {r.line_id: (r.id, r.name, r.age, r.friends) for r in parsers.parse_people_lines(frame(spark, lines)).collect()}
    want = {}
    for i, line in enumerate(lines):
        f = py_drop_cr(line).split(",")
        if len(f) >= 4 and None not in (py_int(f[0]), py_int(f[2]), py_int(f[3])):
            want[i] = (py_int(f[0]), f[1], py_int(f[2]), py_int(f[3]))
    assert got == want


def test_rating_parse_matches_python(spark):
    lines = random_lines(4)
    got = {r.line_id: (r.user_id, r.movie_id, r.score) for r in parsers.parse_rating_lines(frame(spark, lines)).collect()}
    want = {}
    for i, line in enumerate(lines):
        f = re.findall(r"[^ \t\r]+", line)
        plain = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
        if len(f) >= 4 and None not in (py_int(f[0]), py_int(f[1]), py_int(f[3])) and plain.fullmatch(f[2]):
            want[i] = (py_int(f[0]), py_int(f[1]), float(f[2]))
    assert got == want
    movies = Counter(r.movie_id for r in parsers.rated_movies(frame(spark, lines)).collect())
    want_movies = Counter()
    for line in lines:
        f = re.findall(r"[^ \t\r]+", line)
        if len(f) >= 2 and py_int(f[1]) is not None:
            want_movies[py_int(f[1])] += 1
    assert movies == want_movies


def test_latest_per_key_and_top_k_match_python(spark):
    rng = random.Random(6)
    # One key holds a third of the rows, as a hot key would.
    rows = [(0 if rng.random() < 1 / 3 else rng.randint(1, 40), rng.choice([None, 1, 2, 3]), rng.randint(0, 9)) for _ in range(600)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint")
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], ["t"], ["t", "v"]).collect()}
    want = {}
    for k, t, v in rows:
        key = (t is not None, t if t is not None else 0, v)
        if k not in want or key > want[k][0]:
            want[k] = (key, (t, v))
    assert got == {k: tv for k, (_, tv) in want.items()}
    counts = Counter(k for k, _, _ in rows)
    ranked = top_k(spark.createDataFrame(list(counts.items()), "k bigint, n bigint"), 5, [F.desc("n"), F.asc("k")]).collect()
    assert [(r.k, r.n, r["rank"]) for r in ranked] == [
        (k, n, i + 1) for i, (k, n) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5])
    ]


def test_weather_parse_matches_python(spark):
    lines = random_lines(7)
    got = {r.line_id: (r.station, r.element, r.value) for r in parsers.parse_weather_lines(frame(spark, lines)).collect()}
    want = {}
    for i, line in enumerate(lines):
        f = py_drop_cr(line).split(",")
        if len(f) >= 4 and NUM.fullmatch(f[3]):
            want[i] = (f[0], f[2], float(f[3].strip(" \t")))
    assert got == want


def test_title_parse_matches_python(spark):
    lines = random_lines(8)
    got = {r.line_id: (r.movie_id, r.title) for r in parsers.parse_title_lines(frame(spark, lines)).collect()}
    want = {}
    for i, line in enumerate(lines):
        f = py_drop_cr(line).split("|")
        if len(f) >= 2 and py_int(f[0]) is not None:
            want[i] = (py_int(f[0]), f[1])
    assert got == want
