"""Loads from databases and mixed deliveries, lookups and exact sums. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from keyfold.operators.lookup import lookup
from keyfold.session import scratch_path
from keyfold.sources import json_lines

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture
def database() -> str:
    """A database inside this process, without a server."""
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex[:12]};create=true"


def test_a_repeated_key_stops_a_lookup_without_an_order(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    names = spark.createDataFrame([(1, "a"), (2, None), (None, "x"), (None, "y")], "id int, name string")
    assert sorted(map(tuple, lookup(facts, names, "id", ["name"]).collect()), key=str) == [(1, "a"), (2, None), (None, None)]
    with pytest.raises(Exception, match="several dimension rows for key 2"):
        lookup(facts, names.unionByName(names.where("id = 2")), "id", ["name"]).collect()


LINES = ['{"id":"1","line_id":7,"Name":"x","n":1},', '{"id":"2","n":"b","age":1}', '{"id":"3","n":"b","age":1.50}', "no object"]


def test_json_keys_that_clash_with_columns_can_be_written(spark):
    raw = spark.createDataFrame(list(enumerate(LINES)), "line_id long, line string")
    path = scratch_path(spark, "clash")
    json_lines.read_people_json(raw).write.parquet(path)
    assert [(r.Name_, r.line_id_, r.n) for r in spark.read.parquet(path).orderBy("line_id").collect()] == [("x", "7", "1"), (None, None, "b"), (None, None, "b")]


def test_mixed_json_fields_are_found(spark):
    raw = spark.createDataFrame(list(enumerate(LINES)), "line_id long, line string")
    assert json_lines.mixed_fields(raw) == ["age", "n"]
    rows = json_lines.resolve_choice(raw, None).orderBy("line_id").collect()
    assert [r.n.asDict() for r in rows] == [{"long": 1, "string": None}, {"long": None, "string": "b"}, {"long": None, "string": "b"}]
    assert rows[2].age.asDict() == {"long": None, "double": 1.5} and rows[0].id == "1"
