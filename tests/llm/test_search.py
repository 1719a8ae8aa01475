"""Exact vector search against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import vectors


def brute_force(rows, k, is_query):
    known = [(i, v) for i, v in rows if v is not None]
    found = []
    for i, v in known:
        if is_query(i):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in known if j != i)
            found += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("n", [0, 1, 4, 700])
def test_nearest_matches_brute_force(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, rng.integers(-40, 40, 7).tolist()) for i in range(n)]
    same = rng.integers(-40, 40, 7).tolist()
    rows = [(i, same if i % 3 == 0 else None if i % 50 == 7 else v) for i, v in rows]  # a third of the rows are equal
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("score", F.lit("x"))
    found = vectors.nearest(spark, frame, F.col("vec_id") % 10 == 0, k=5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5, lambda i: i % 10 == 0)


def test_whole_numbers_of_odd_vectors(spark):
    cases = [None, [], [0.5, -0.001], [float("nan")], [1.0, None], [float("inf")]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "i int, v array<float>")
    found = {r.i: r.w for r in rows.select("i", vectors.whole_numbers(F.col("v"), 256).alias("w")).collect()}
    assert found == {0: None, 1: [], 2: [128, -1], 3: None, 4: None, 5: None}
