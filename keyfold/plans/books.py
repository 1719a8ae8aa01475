"""Word-count jobs over book text, with the minimal original tokeniser.

Each line loses one trailing CR and every full stop, then splits at each single
space. Empty pieces are words too (a blank line is one empty word, a doubled space
adds one), and case, tabs, punctuation and Unicode are kept as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import words
from keyfold.operators.ranking import top_k
from keyfold.session import scratch_path
from keyfold.sources.tables import read_table


# Jobs of this module that take (spark, tables_dir).
JOBS = [
    "book_tokens",
    "word_frequency",
    "top_words",
    "word_frequency_by_book",
    "approx_distinct_words",
    "book_phrases",
]


def book_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence: ``line_id, position, book_id, word``."""
    lines = read_table(spark, tables_dir, "book_lines")
    tokens = lines.select("line_id", "book_id", F.posexplode(words("line")).alias("position", "word"))
    return tokens.select("line_id", F.col("position").cast("int"), "book_id", "word")


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "book_lines")
    return lines.select("book_id", F.explode(words("line")).alias("word"))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per distinct word (unordered); hot words are pre-counted in each task."""
    return _words(spark, tables_dir).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with its count, rarest first, then by word in code-point order."""
    return word_counts(spark, tables_dir).orderBy(F.asc("n"), F.asc("word"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties to the smaller word."""
    ranked = top_k(word_counts(spark, tables_dir), k, [F.desc("n"), F.asc("word")])
    return ranked.select("rank", "word", "n")


def word_frequency_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts within each book."""
    return _words(spark, tables_dir).groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_words(spark: SparkSession, tables_dir: str, log_buckets: int = 16) -> DataFrame:
    """Estimated number of distinct words from one HyperLogLog sketch.

    Each task folds its words into a small sketch and only sketches are merged, so no word list
    is shuffled; 2^16 buckets put a 2% miss beyond four standard errors. The sketch leaves out
    empty text, which is a word here, so it takes hashes of the words.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("word"), F.lit(log_buckets))
    return _words(spark, tables_dir).agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_words"))


def with_totals(pairs: DataFrame, word: str, name: str, total: int) -> DataFrame:
    """Add ``name``: the summed ``n`` of all pairs that have the same ``word``.

    Words with at least a thousandth of all occurrences, a thousand at most, are sent to every task. So
    the many pairs of a very common word don't meet in one.
    """
    totals = pairs.groupBy(word).agg(F.sum("n").alias(name))
    common = totals.where(F.col(name) >= total / 1000).withColumnRenamed(name, "_common")
    marked = pairs.join(F.broadcast(common), word, "left")
    found = marked.where("_common IS NOT NULL").withColumnRenamed("_common", name)
    return found.unionByName(marked.where("_common IS NULL").drop("_common").join(totals, word))


def book_phrases(spark: SparkSession, tables_dir: str, least_score: float = 10.83) -> DataFrame:
    """Neighbouring words that occur together more often than chance would have it, by log-likelihood ratio.

    A score of 10.83 is reached by one in a thousand pairs of unrelated words. Empty words don't count,
    and pairs don't span lines.
    """
    own = F.filter(words("line"), lambda w: w != "")
    lines = read_table(spark, tables_dir, "book_lines").select(own.alias("words")).where(F.size("words") > 1)
    pair = F.arrays_zip(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1))
    path = scratch_path(spark, "word-pairs")
    found = lines.select(F.inline(pair)).toDF("first_word", "second_word")
    found.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    pairs = spark.read.parquet(path)
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counted = with_totals(with_totals(pairs, "first_word", "begins", total), "second_word", "ends", total)

    def part(count, row, column):
        """One cell of the table of pairs that do or don't begin and end with these words."""
        return F.when(count > 0, count * F.log(count * F.lit(float(total)) / (row.cast("double") * column))).otherwise(0.0)

    n, begins, ends, others = F.col("n"), F.col("begins"), F.col("ends"), F.lit(total)
    cells = [
        (n, begins, ends), (begins - n, begins, others - ends), (ends - n, others - begins, ends),
        (others - begins - ends + n, others - begins, others - ends),
    ]
    expected = begins.cast("double") * ends / total if total else F.lit(0.0)
    scored = counted.select("first_word", "second_word", "n", expected.alias("expected"), (2 * sum(part(*c) for c in cells)).alias("score"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("score") >= least_score))


# Reference SQL (DuckDB) for the word jobs, over the table ``book_lines``.
BOOK_TOKENS_SQL = r"""
SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, book_id, f[pos] AS word
FROM (SELECT line_id, book_id, string_split(replace(regexp_replace(line, '\r$', ''), '.', ''), ' ') AS f FROM book_lines),
     LATERAL (SELECT unnest(range(1, len(f) + 1)) AS pos)
"""

WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(string_split(replace(regexp_replace(line, '\r$', ''), '.', ''), ' ')) AS word FROM book_lines)
GROUP BY word
"""

WORD_FREQUENCY_SQL = f"SELECT word, n FROM ({WORD_COUNTS_SQL}) ORDER BY n, word"

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 20
"""

WORD_FREQUENCY_BY_BOOK_SQL = r"""
SELECT book_id, word, count(*) AS n FROM (
  SELECT book_id, unnest(string_split(replace(regexp_replace(line, '\r$', ''), '.', ''), ' ')) AS word FROM book_lines)
GROUP BY book_id, word
"""

BOOK_PHRASES_SQL = r"""
WITH lines AS (SELECT list_filter(string_split(replace(regexp_replace(line, '\r$', ''), '.', ''), ' '), lambda w: w <> '') AS w FROM book_lines),
     pairs AS (SELECT w[i] AS first_word, w[i + 1] AS second_word, count(*) AS n
               FROM (SELECT w, unnest(range(1, len(w))) AS i FROM lines) GROUP BY ALL),
     counted AS (SELECT *, CAST(sum(n) OVER (PARTITION BY first_word) AS DOUBLE) AS a, CAST(sum(n) OVER (PARTITION BY second_word) AS DOUBLE) AS b,
                        CAST(sum(n) OVER () AS DOUBLE) AS t FROM pairs),
     scored AS (SELECT first_word, second_word, n, a * b / t AS expected, 2 * (
         n * ln(n * t / (a * b)) + CASE WHEN a > n THEN (a - n) * ln((a - n) * t / (a * (t - b))) ELSE 0 END
         + CASE WHEN b > n THEN (b - n) * ln((b - n) * t / ((t - a) * b)) ELSE 0 END
         + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) * t / ((t - a) * (t - b))) ELSE 0 END) AS score FROM counted)
SELECT * FROM scored WHERE n > expected AND score >= 10.83
"""
