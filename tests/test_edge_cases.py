"""Semantic edge cases, on small tables each test builds itself (odd rows included)."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import os

import pytest
from keyfold.plans import books, people, ratings, roundtrip, weather
from keyfold.session import scratch_path
from keyfold.sources import json_lines


def line_tables(spark, **tables) -> str:
    """Write each list of lines as ``<name>.parquet`` (line_id from 1) in a fresh folder."""
    folder = scratch_path(spark, "edge")
    for name, lines in tables.items():
        rows = [(i + 1, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "line_id bigint, line string").write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_floored_and_exact_means(spark):
    # Made-up people lines (names and numbers invented for the test), with malformed ones.
    lines = ["1,Ann,30,3", "2,Bob,30,4\r", "3, Cy, 40, -3", "4,Di,40,-4", "5,Ed,x,1", "6,Fay,40", ""]
    folder = line_tables(spark, people_lines=lines)
    assert as_dict(people.friends_by_age(spark, folder), "age", "mean_friends") == {30: 3, 40: -4}
    assert as_dict(people.exact_mean_friends_by_age(spark, folder), "age", "mean_friends") == {30: 3.5, 40: -3.5}
    assert as_dict(people.age_histogram(spark, folder), "age", "n") == {30: 2, 40: 2}


def test_padded_fields_keep_the_name_as_written(spark):
    # Made-up people lines with padded fields.
    folder = line_tables(spark, people_lines=["7, Zoë , 21 ,5,extra", "8,+9,-2,0"])
    rows = sorted(people.parse_people_lines(spark, folder).collect())
    assert [(r.id, r.name, r.age, r.friends) for r in rows] == [(7, " Zoë ", 21, 5), (8, "+9", -2, 0)]


def test_text_minimum_compares_code_points(spark):
    lines = [
        "S1,20200101,TMIN,-148", "S1,20200102,TMIN,-135", "S2,20200101,TMIN,9", "S2,20200102,TMIN,10",
        "S3,20200101,TMIN, 5", "S3,20200102,TMIN,-9", "S4,20200101,TMIN,", "S4,20200101,TMIN,3",
        "S5,20200101,TMIN ,1", "S5,20200101,tmin,1",
    ]
    folder = line_tables(spark, weather_lines=lines)
    assert as_dict(weather.station_min_temperature_text(spark, folder), "station", "min_text") == {
        "S1": "-135", "S2": "10", "S3": " 5", "S4": "",
    }
    assert as_dict(weather.station_min_temperature(spark, folder), "station", "min_value") == {
        "S1": -148.0, "S2": 9.0, "S3": -9.0, "S4": 3.0,
    }


def test_maximum_matches_tmax_as_a_substring_and_range_keeps_missing_sides(spark):
    lines = ["S1,d,TMAX,10", "S1,d,xTMAXy,30", "S1,d,tmax,99", "S1,d,TMAX,NaN", "S2,d,TMIN,-5", "S3,d,TMAX,+5"]
    folder = line_tables(spark, weather_lines=lines)
    assert as_dict(weather.station_max_temperature(spark, folder), "station", "max_value") == {"S1": 30.0, "S3": 5.0}
    got = {r.station: (r.min_tmin, r.max_tmax, r.spread) for r in weather.station_temperature_range(spark, folder).collect()}
    assert got == {"S1": (None, 30.0, None), "S2": (-5.0, None, None), "S3": (None, 5.0, None)}


def test_tokeniser_keeps_empty_words_and_deletes_full_stops(spark):
    folder = scratch_path(spark, "edge-books")
    rows = [(1, 1, "Go  go. a.b"), (2, 1, ""), (3, 2, "\tx. \r")]
    spark.createDataFrame(rows, "line_id bigint, book_id bigint, line string").write.parquet(f"{folder}/book_lines.parquet")
    counts = as_dict(books.word_frequency(spark, folder), "word", "n")
    assert counts == {"Go": 1, "go": 1, "ab": 1, "": 3, "\tx": 1}
    tokens = [(r.line_id, r.position, r.word) for r in books.book_tokens(spark, folder).orderBy("line_id", "position").collect()]
    assert tokens == [(1, 0, "Go"), (1, 1, ""), (1, 2, "go"), (1, 3, "ab"), (2, 0, ""), (3, 0, "\tx"), (3, 1, "")]


def test_top_k_breaks_ties_by_key(spark):
    lines = ["u 5 1 1", "u 3 1 1", "u 4 1 1", "u 9 1 1", "u 9 1 1", "u 5 1 1", "u 3 1 1", "u 4 1 1", "u 2"]
    folder = line_tables(spark, rating_lines=lines, title_lines=["3|Three", "4|Four"])
    top = ratings.top_movies_with_titles(spark, folder, k=2).collect()
    assert [(r["rank"], r.movie_id, r.n) for r in top] == [(1, 3, 2), (2, 4, 2)]
    assert ratings.most_popular_movie(spark, folder).collect()[0].movie_id == 3


def test_title_lookup_marks_missing_and_takes_the_latest_line(spark):
    ratings_lines = ["1 10 5 0", "1 11 5 0", "2 12 5 0", "2 12 4 0"]
    titles = ["10|Old", "12|Same", "10|New", "11|Same", "junk", "x|Bad"]
    folder = line_tables(spark, rating_lines=ratings_lines, title_lines=titles)
    rows = {r.movie_id: (r.title, r.has_title, r.n) for r in ratings.movie_counts_with_titles(spark, folder).collect()}
    assert rows == {10: ("New", True, 1), 11: ("Same", True, 1), 12: ("Same", True, 2)}
    folder = line_tables(spark, rating_lines=ratings_lines + ["3 13 1 0"], title_lines=titles)
    missing = ratings.ratings_missing_titles(spark, folder).collect()
    assert [(r.movie_id, r.n) for r in missing] == [(13, 1)]
    latest = {r.movie_id: (r.title, r.versions) for r in ratings.latest_title_per_movie(spark, folder).collect()}
    assert latest[10] == ("New", 2)


def test_unknown_table_format_raises(spark):
    with pytest.raises(ValueError):
        roundtrip.table_round_trip(spark, spark.range(1), "orc", "t", scratch_path(spark, "edge-orc"))


def test_people_json_schema_is_declared():
    assert json_lines.PEOPLE_JSON_COLUMNS == ["line_id", "id", "name", "age", "friends", "address"]


def test_scratch_paths_are_unique(spark):
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_lookup_raises_or_marks_missing_keys(spark):
    from keyfold.operators.lookup import lookup

    facts = spark.createDataFrame([(1, 5), (2, 6), (9, 7)], "id bigint, n bigint")
    dim = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1)], "id bigint, name string, version bigint")
    marked = {r.id: (r.name, r.found) for r in lookup(facts, dim, "id", ["name"], "version", match_col="found").collect()}
    assert marked == {1: ("b", True), 2: ("c", True), 9: (None, False)}
    with pytest.raises(Exception, match="no dimension row"):
        lookup(facts, dim, "id", ["name"], "version", on_missing="error").collect()
    assert lookup(facts.where("id < 3"), dim, "id", ["name"], "version", on_missing="error").count() == 2
