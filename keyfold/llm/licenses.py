"""Finding licence phrases and notices in texts by diagonal voting, with DataFrame functions only.

Every run of three words is hashed and joined to its positions in the templates. A hit votes for
the diagonal (place in the text less place in the template) on which a copy of the template would
start. Votes are added up by diagonal, and neighbouring diagonals are merged, as a word put in or
left out moves the rest of a notice to the next one. Spans with enough votes are then compared
with the template letter by letter.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """Words that show a licence; ``similarity`` is the least share of letters in which a span may agree."""

    label: str
    text: str
    similarity: float = 1.0


#: Short phrases that name a licence; every word has to be there.
PHRASES = [
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
]

#: Openings of common notices and the usual ways to name a licence; small changes are allowed.
NOTICES = [
    Template(label, text, 0.85)
    for label, text in [
        ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
        ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
        ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
        ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
        ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
        ("cc0", "has waived all copyright and related or neighboring rights to this work"),
        ("gpl", "licensed under the gnu general public license"),
        ("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
        ("lgpl", "redistribute it and or modify it under the terms of the gnu lesser general public license"),
        ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
        ("mpl-2", "is subject to the terms of the mozilla public license v 2 0"),
        ("unlicense", "this is free and unencumbered software released into the public domain"),
    ]
]


def words(text: Column) -> Column:
    """Words of ASCII letters, digits and any other characters, lower-cased; none for null.

    The Kelvin sign is the one other character that lower-cases to an ASCII letter; it is kept apart.
    """
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def gram_hashes(found: Column) -> Column:
    """A hash for the run of words that begins at each word; the last runs are shorter and match nothing."""
    return F.transform(found, lambda w, i: F.xxhash64(w, *[F.get(found, i + k) for k in range(1, GRAM)]))


def _templates(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """``gram, template, at`` and the template's own columns; the gram 0 stands for no template."""
    rows = [
        F.struct(F.lit(i).alias("template"), F.lit(t.text).alias("wanted"), F.lit(t.similarity).alias("least"))
        for i, t in enumerate(templates)
    ]
    table = spark.range(1).select(F.explode(F.array(*rows)).alias("t")).select("t.*")
    table = table.withColumn("length", F.size(F.split("wanted", " ")))
    grams = table.select("*", F.posexplode(gram_hashes(F.split("wanted", " "))).alias("at", "gram"))
    none = F.lit(None)
    return grams.where(F.col("at") <= F.col("length") - GRAM).unionByName(
        spark.range(1).select(
            none.cast("int").alias("template"), none.cast("string").alias("wanted"), none.cast("double").alias("least"),
            none.cast("int").alias("length"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("gram"),
        )
    )


def find_licenses(
    spark: SparkSession, rows: DataFrame, row_id: str = "doc_id", text: str = "text",
    phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES, least_votes: float = 0.4,
) -> DataFrame:
    """One row for each input row: ``row_id, n_words`` and ``spans``.

    A span has ``label, phrase`` (whether it is one of the phrases), ``first_word, n_words`` and
    ``similarity``. Phrases and notices need three words at least. Texts without any, empty and null
    ones have an empty list. Rows that repeat an id are kept apart.
    """
    templates = [*phrases, *notices]
    read = rows.select(F.col(row_id).alias("row_id"), words(F.col(text)).alias("words"))
    read = read.withColumn("row", F.monotonically_increasing_id())
    # Each text also has the gram 0, so that it stays when nothing else of it matches.
    grams = F.concat(F.array(F.lit(0).cast("long")), gram_hashes(F.col("words")))
    hits = read.select("row", "row_id", "words", F.posexplode(grams).alias("place", "gram")).join(
        F.broadcast(_templates(spark, templates)), "gram"
    )
    start = F.col("place") - 1 - F.col("at")
    own = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.coalesce("length", F.lit(0)))
    votes = hits.select(
        "row", "row_id", F.size("words").alias("total"), "template", "wanted", "least", "length",
        start.alias("start"), F.array_join(own, " ").alias("span"),
    )
    diagonals = votes.groupBy("row", "template", "start").agg(
        *[F.first(c).alias(c) for c in ("row_id", "total", "wanted", "least", "length", "span")], F.count("*").alias("votes")
    )
    # Phrases stay on their diagonal; notices may drift by a tenth of their length.
    drift = F.when(F.col("least") < 1, F.ceil(F.col("length") / 10)).otherwise(0)
    line = Window.partitionBy("row", "template").orderBy("start")
    begins = F.coalesce(F.col("start") - F.lag("start").over(line) > drift, F.lit(True)).cast("int")
    merged = diagonals.withColumn("begins", begins).withColumn("band", F.sum("begins").over(line))
    spans = merged.groupBy("row", "template", "band").agg(
        *[F.first(c).alias(c) for c in ("row_id", "total", "wanted", "least", "length")],
        F.sum("votes").alias("votes"),
        F.max_by(F.struct("start", "span"), F.struct("votes", -F.col("start"))).alias("best"),
    )
    distance = F.levenshtein("best.span", "wanted")
    similarity = 1 - distance / F.greatest(F.length("best.span"), F.length("wanted"))
    checked = spans.withColumn("similarity", F.when(F.col("votes") >= least_votes * (F.col("length") - GRAM + 1), similarity))
    labels = F.array(*[F.lit(t.label) for t in templates])
    span = F.struct(
        F.get(labels, F.col("template")).alias("label"),
        (F.col("template") < len(phrases)).alias("phrase"),
        F.greatest(F.col("best.start"), F.lit(0)).cast("long").alias("first_word"),
        F.col("length").cast("long").alias("n_words"),
        "similarity",
    )
    found = checked.groupBy("row").agg(
        F.first("row_id").alias("row_id"),
        F.first("total").cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(F.col("similarity") >= F.col("least"), span))).alias("spans"),
    )
    return found.select(F.col("row_id").alias(row_id), "n_words", "spans")
