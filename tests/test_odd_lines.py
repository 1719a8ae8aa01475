"""Odd lines and values: none is lost, and none stops a job. All lines here are made up for the tests."""

from __future__ import annotations

import pytest

from keyfold.operators.compare import version_changes
from keyfold.plans import books, people, ratings
from keyfold.session import scratch_path
from keyfold.sources.tables import read_line_files


def line_table(spark, name, lines):
    folder = scratch_path(spark, "odd-lines")
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_rating_times_of_any_size_count(spark):
    folder = line_table(spark, "rating_lines", ["1 7 4 1600000000000", "2 7 2 1600000000", "3 7 x 1"])
    assert ratings.movie_mean_score(spark, folder).collect() == [(7, 2, 3.0)]
    times = {r.user_id: r.rated_at is None for r in ratings.parse_rating_lines(spark, folder).collect()}
    assert times == {1: True, 2: False}


def test_friend_counts_may_exceed_a_long_in_total(spark):
    folder = line_table(spark, "people_lines", ["1,A,30,9223372036854775807", "2,B,30,1"])
    assert people.friends_by_age(spark, folder).collect() == [(30, 2**62)]


def test_line_ids_follow_file_names_and_lines(spark, tmp_path):
    (tmp_path / "2023.txt").write_text("a\nb\n")
    (tmp_path / "2024.txt").write_text("".join(f"line {i}\n" for i in range(2000)))
    rows = read_line_files(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [r.line for r in rows] == ["a", "b", *(f"line {i}" for i in range(2000))]
    assert len({r.line_id for r in rows}) == 2002


def test_version_changes(spark):
    old = spark.createDataFrame([(1, "a", [1]), (2, "b", None), (3, "c", [])], "id int, t string, l array<int>")
    new = spark.createDataFrame([(1, "a", [1]), (2, "b", []), (4, None, None)], "id int, t string, l array<int>")
    found = {r.id: (r.change, r.changed_columns) for r in version_changes(old, new, "id").collect()}
    assert found == {2: ("changed", ["l"]), 3: ("removed", None), 4: ("added", None)}


def test_sketches_stay_within_their_error(spark, medium):
    exact = books.word_counts(spark, medium).count()
    assert books.approx_distinct_words(spark, medium).first()[0] == pytest.approx(exact, rel=0.02)
    exact = dict(ratings.movie_distinct_raters(spark, medium).collect())
    assert dict(ratings.approx_movie_distinct_raters(spark, medium).collect()) == pytest.approx(exact, rel=0.05)


def test_recommendations_are_unseen_and_of_the_favourite_genre(spark):
    base = scratch_path(spark, "recommendations")
    titles = ["1|A|01-Jan-2000|War", "2|B|01-Jan-2000|War,Love", "3|C|01-Jan-2000|Love", "4|D|01-Jan-2000|Love", "5|E||War"]
    lines = ["1 1 5 9", "1 3 1 9", "2 1 4 9", "2 2 5 9", "2 5 3 9", "3 3 5 9", "3 1 1 9", "4 4 4 9", "4 4 2 9", "4 1 1 9"]
    for name, rows in (("title_lines", titles), ("rating_lines", lines)):
        spark.createDataFrame(list(enumerate(rows)), "line_id bigint, line string").write.parquet(f"{base}/{name}.parquet")
    found = ratings.movie_recommendations(spark, base, k=2).orderBy("user_id", "rank").collect()
    # User 2 likes War best and has seen all three of its movies.
    assert [(r.user_id, r.rank, r.movie_id, r.genre) for r in found] == [
        (1, 1, 2, "War"), (1, 2, 5, "War"), (3, 1, 2, "Love"), (3, 2, 4, "Love"), (4, 1, 2, "Love"), (4, 2, 3, "Love"),
    ]


def test_recommendations_for_a_user_who_has_seen_the_best_of_a_genre(spark):
    base = scratch_path(spark, "recommendations")
    titles = [f"{i}|M{i}|01-Jan-2000|War" for i in range(1, 231)]
    lines = [f"1 {i} 5 9" for i in range(1, 206)] + [f"2 {i} 1 9" for i in range(206, 231)] + [f"3 {i} 5 9" for i in range(1, 226)]
    for name, rows in (("title_lines", titles), ("rating_lines", lines)):
        spark.createDataFrame(list(enumerate(rows)), "line_id bigint, line string").write.parquet(f"{base}/{name}.parquet")
    found = {}
    for r in ratings.movie_recommendations(spark, base).orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append(r.movie_id)
    assert found == {1: [*range(206, 216)], 2: [*range(1, 11)], 3: [*range(226, 231)]}
