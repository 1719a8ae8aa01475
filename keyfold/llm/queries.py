"""One function for each job over a folder of tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    maxent,
    packing,
    simhash,
    term_scan,
    toxicity,
    urls,
    vectors,
    word_bpe,
    wordpiece,
)
from keyfold.llm.texts import remainder
from keyfold.sources.tables import read_table


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's main language, its share of the letters, and the languages of its spans.

    A quarter of the documents is held out from training, to measure accuracy on.
    """
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", remainder("doc_id", 4) == 2)
    model = language.train(documents.where("not held_out"))
    return language.label(spark, documents, model, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("share").alias("score"),
        "span_languages", "span_words",
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector the five others with the highest inner products, all as whole 256ths."""
    rows = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", vectors.whole_numbers(F.col("embedding"), 256).alias("vector")
    )
    found = vectors.nearest(spark, rows, F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", "vec_id", "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every page's URL, and the rule that says so, if there is one."""
    rules = [
        urls.Rule("allow", "com"),
        urls.Rule("block", "example.com", "/en/"),
        urls.Rule("allow", "www.example.com", "/en/"),
        urls.Rule("block", "net", "/es/"),
        urls.Rule("block", "net", "/fr/"),
    ]
    return urls.judge(spark, read_table(spark, tables_dir, "pages"), rules, urls.train(), ["page_id"])


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, by token shares and by the language model.

    A seventh of the documents is held out from training, to measure both on.
    """
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", remainder("doc_id", 7) == 2)
    return maxent.score_texts(spark, documents, "held_out")


def wordpiece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of word pieces."""
    return wordpiece.count_pieces(spark, read_table(spark, tables_dir, "documents"), ["doc_id"])


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licences: places of the phrases that name one, and labels of all phrases and notices."""
    found = licenses.find_licenses(spark, read_table(spark, tables_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(phrases, lambda s: s["first_word"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["similarity"])), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic. A fifth of the documents is held out from training."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", remainder("doc_id", 5) == 0)
    model = toxicity.train(documents.where("not held_out"), read_table(spark, tables_dir, "labels"))
    scores = toxicity.score(spark, documents, model, ["doc_id", "held_out"])
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the place and how much of it is there."""
    documents, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return decontamination.find_leaks(spark, documents, items)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    documents = read_table(spark, tables_dir, "documents")
    groups = simhash.near_duplicate_groups(spark, documents, width=3, radius=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text decoded from them."""
    documents = read_table(spark, tables_dir, "documents")
    tokens = bpe.decode(spark, bpe.encode(spark, documents, ["doc_id"]))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096, with a checksum of each piece's ids."""
    documents = read_table(spark, tables_dir, "documents")
    pieces = packing.pack_texts(spark, documents, word_bpe.encoder(spark, end=1), 4096, ["doc_id"])
    return packing.with_checksums(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", F.col("offset").cast("long").alias("offset")
    )


def texts_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item's words best."""
    documents, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return term_scan.best_texts(spark, documents, items, k=20)
