"""Preparing a training corpus in stages, each reading what the one before it kept.

Documents without a clear language, toxic ones, near-duplicates and those that give away benchmark
items go; the rest is turned into token ids. Every stage takes ``(spark, docs, tables_dir)`` and
returns documents with all their columns, the last one their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import bpe, decontamination, language, simhash, toxicity
from keyfold.llm.texts import keep_texts, remainder, written
from keyfold.sources.tables import read_table

#: A text is rejected if no language has this share of its letters.
LEAST_LANGUAGE_SHARE = 1 / 3
TOXIC_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a known language; null texts and those without letters go."""
    model = language.train(docs.where(remainder("doc_id", 4) != 2))
    labels = language.labeller(spark, model)

    def judge():
        label = labels()

        def keep(texts):
            names, shares = label(texts)[:2]
            return [[n != language.UNKNOWN and s >= LEAST_LANGUAGE_SHARE for n, s in zip(names, shares)]]

        return keep

    return keep_texts(docs, "text", judge)


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is low. Without labels nothing counts as toxic."""
    model = toxicity.train(docs.where(remainder("doc_id", 5) != 0), read_table(spark, tables_dir, "labels"))
    scores = toxicity.scorer(spark, model)

    def judge():
        score = scores()
        return lambda texts: [score(texts)[0] < TOXIC_SCORE]

    return keep_texts(docs, "text", judge)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.one_of_each_group(spark, docs, width=3, radius=3)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontamination.without_leaks(spark, docs, read_table(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text."""
    tokens = bpe.decode(spark, bpe.encode(spark, docs, ["doc_id", "text"]))
    exact = F.coalesce("text", F.lit("")) == F.col("decoded")
    return tokens.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), exact.alias("decodes_exactly"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written once and read by the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
