"""JSON-lines people: one object per line, often indented and followed by a comma.

Such files are not a JSON array, so a whole-file JSON reader would stop at the first
object. Each line is read on its own instead: blanks trimmed, one trailing comma
removed, and the rest must be a single JSON object.

A line is parsed once, to a map from its keys to the text of their values. Spark would
rewrite numbers (``1.50`` as ``1.5``), so numbers and booleans are turned into marked
strings first. The mark also tells them from quoted values later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators import schema as schema_ops
from keyfold.operators.rows import keep_rows

# Keys that every people table has as columns; address is an object of city and zip.
PEOPLE_KEYS = ["id", "name", "age", "friends", "address"]
PEOPLE_JSON_COLUMNS = ["line_id", *PEOPLE_KEYS]

# A character for private use, which marks values that are written without quotes.
MARK = ""
# From the end of the last match: strings and anything but numbers and booleans, then one of these.
_BARE_VALUE = (
    r'(?s)\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9tf-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false)(?=[\s,}\]])"
)
_LAST = "end of the line"
_TEXTS = "map<string,string>"


def object_text(line: Column | str) -> Column:
    """The line with outer blanks trimmed and then one trailing comma removed
    (blanks left before that comma are trimmed too, as JSON allows them)."""
    col = F.col(line) if isinstance(line, str) else line
    trimmed = F.regexp_replace(col, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    return F.regexp_replace(trimmed, r"[ \t\r\n]*,\z", "")


def marked_values(line: Column | str) -> Column:
    """Each key of the line's object with its value as text, or NULL if the line isn't a single object.

    The object is read as the first of two in an array. Another object on the line, text behind it
    or a stray bracket leaves no such array, so the parse must have reached the line's end.
    """
    text = F.regexp_replace(object_text(line), _BARE_VALUE, f'$1"{MARK}$2"')
    array = F.concat(F.lit("["), text, F.lit(f',{{"{_LAST}":""}}]'))
    found = F.from_json(array, f"array<{_TEXTS}>", {"allowSingleQuotes": "false"})
    alone = (F.size(found) == 2) & F.map_contains_key(F.get(found, 1), _LAST) & text.startswith("{")
    return F.when(alone, F.get(found, 0))


def plain(value: Column) -> Column:
    """A value's text as written, without the mark; also within lists and objects."""
    inside = F.regexp_replace(value, f'"{MARK}([^"]*)"', "$1")
    bare = F.when(value.startswith(MARK), F.substring(value, 2, 1 << 30))
    return bare.when(value.startswith("[") | value.startswith("{"), inside).otherwise(value)


def person(values: Column, key: str) -> Column:
    """The column of one key: text, or for the address a struct of city and zip (NULL if it is no object)."""
    value = F.try_element_at(values, F.lit(key))
    if key != "address":
        return plain(value).alias(key)
    inner = F.from_json(F.when(value.startswith("{"), value), _TEXTS)
    parts = [plain(F.try_element_at(inner, F.lit(k))).alias(k) for k in ("city", "zip")]
    return F.when(inner.isNotNull(), F.struct(*parts)).alias(key)


def _with_values(raw: DataFrame) -> DataFrame:
    return raw.select("line_id", "line", marked_values("line").alias("values"))


def check_people_json(raw: DataFrame) -> DataFrame:
    """Every line with the declared columns, the ``object``'s text and a ``reason`` (NULL when the line is one object)."""
    values = F.col("values")
    reason = F.when(values.isNull(), F.lit("not a single JSON object"))
    found = F.when(values.isNotNull(), object_text("line")).alias("object")
    return _with_values(raw).select("line_id", "line", *[person(values, k) for k in PEOPLE_KEYS], found, reason.alias("reason"))


def other_keys(raw: DataFrame) -> list[str]:
    """Keys on any counting line beyond the declared ones, in text order.

    A quick look at the keys of all lines mostly finds none. Only if it does are the lines parsed in full.
    """

    def others(keys: Column, lines: DataFrame) -> DataFrame:
        return lines.select(F.explode(keys).alias("key")).where(~F.col("key").isin(PEOPLE_KEYS)).distinct()

    if others(F.json_object_keys(object_text("line")), raw).isEmpty():
        return []
    return sorted(r["key"] for r in others(F.map_keys("values"), _with_values(raw)).collect())


def column_names(others: list[str]) -> dict[str, str]:
    """A column name for every key: its own, with underscores added if another column has it in any case."""
    names, taken = {k: k for k in PEOPLE_KEYS}, {c.lower() for c in PEOPLE_JSON_COLUMNS}
    for key in others:
        name = key
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names[key] = name
    return names


def mixed_fields(raw: DataFrame) -> list[str]:
    """Keys whose values are of more than one type (whole number, fraction, text, boolean) on the counting lines."""
    counted = keep_rows(_with_values(raw), F.col("values").isNotNull())
    values = counted.select(F.explode("values").alias("key", "value")).where("value IS NOT NULL")
    kinds = values.select("key", schema_ops.value_kind(as_variant(F.col("value"))).alias("kind")).distinct()
    return sorted(r["key"] for r in kinds.groupBy("key").count().where("count > 1").collect())


def as_variant(value: Column) -> Column:
    """A value written without quotes as a VARIANT number or boolean, any other as a VARIANT string."""
    return F.when(value.startswith(MARK), F.try_parse_json(plain(value))).otherwise(value.cast("variant"))


def read_people_json(raw: DataFrame) -> DataFrame:
    """Counting JSON lines as ``line_id``, the declared columns, and one text column for every other key found.

    Finding the keys takes a pass of its own over the lines; only their names reach the driver.
    """
    columns = [person(F.col("values"), k).alias(name) for k, name in column_names(other_keys(raw)).items()]
    return keep_rows(_with_values(raw), F.col("values").isNotNull()).select("line_id", *columns)


def resolve_choice(raw: DataFrame, fields: tuple[str, ...] | None = ("age", "friends")) -> DataFrame:
    """Counting JSON people with each mixed-type field as a struct of one member per type seen.

    Values written without quotes become VARIANT numbers and booleans, others VARIANT strings, and
    :func:`keyfold.operators.schema.resolve_choice` turns them into structs. With ``fields`` None
    the mixed fields are found in the data, new keys included, and every key has a column.
    """
    names = {k: k for k in PEOPLE_KEYS}
    if fields is None:
        fields, names = tuple(mixed_fields(raw)), column_names(other_keys(raw))
    counted = keep_rows(_with_values(raw), F.col("values").isNotNull())

    def column(key: str) -> Column:
        if key not in fields:
            return person(F.col("values"), key)
        return as_variant(F.try_element_at("values", F.lit(key)))

    typed = counted.select("line_id", *[column(k).alias(name) for k, name in names.items()])
    return schema_ops.resolve_choice(typed, [names[k] for k in fields])


def key_report(raw: DataFrame) -> DataFrame:
    """``path, type, lines`` for every key path (a JSON Pointer) and value type on counting lines, at any depth.

    Lists aren't entered. Objects may nest to any depth, which column expressions can't follow, so
    each task walks its lines in Python and sends only its counts.
    """
    counted = keep_rows(_with_values(raw), F.col("values").isNotNull()).select(object_text("line").alias("text"))

    def count(batches):
        import json
        from collections import Counter

        import pyarrow as pa

        def paths(value, path):
            for key, inner in value.items():
                own = f"{path}/{key.replace('~', '~0').replace('/', '~1')}"
                yield own, kinds[type(inner)]
                if isinstance(inner, dict):
                    yield from paths(inner, own)

        kinds = {str: "string", int: "long", float: "double", bool: "boolean", dict: "object", list: "list", type(None): "null"}
        found = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(set(paths(json.loads(text, strict=False), "")))
        names, types = ([x[i] for x in found] for i in (0, 1))
        columns = [pa.array(names, pa.string()), pa.array(types, pa.string()), pa.array(list(found.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["path", "type", "lines"])

    found = counted.mapInArrow(count, "path string, type string, lines bigint")
    return found.groupBy("path", "type").agg(F.sum("lines").alias("lines"))
