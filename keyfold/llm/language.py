"""Language of texts and of spans within them.

Every word gets a score for each learned language: how likely its byte trigrams are there.
Scripts narrow the candidates, since a language that doesn't write a word's script is no
candidate for it. Viterbi then labels the words of a text so that the summed scores, less a
penalty for each change of language, are as high as can be. That keeps single borrowed words in
their surroundings and still finds longer passages in another language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.texts import shared, text_slices, with_text_columns

UNKNOWN = "und"
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
#: What a word loses for a language that doesn't write its script: more than any switch.
WRONG_SCRIPT = 1000.0
#: Bytes whose trigrams are scored at once, and whose words are labelled at once.
SCORED_BYTES, LABELLED_BYTES = 1 << 20, 16 << 20

#: The first byte of a character in UTF-8 that begins each range of scripts.
SCRIPT_STARTS = {
    0x00: "Latin",
    0xCD: "Greek",
    0xD0: "Cyrillic",
    0xD4: "Armenian",
    0xD7: "Hebrew",
    0xD8: "Arabic",
    0xE0: "Indic and South-East Asian",
    0xE1: "Georgian, Ethiopic and others; also Latin and Greek with rare accents",
    0xE2: "signs",
    0xE3: "Chinese and Japanese",
    0xEA: "Korean",
    0xEE: "others",
}
SCRIPT_OF_BYTE = np.searchsorted(list(SCRIPT_STARTS), np.arange(256), side="right").astype(np.int8) - 1
SCRIPT_OF_BYTE[0x80:0xC0] = 0  # the later bytes of a character
SCRIPT_OF_BYTE[[0xE1, 0xE2]] = 0  # too mixed to tell languages apart
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 32 for b in range(256))
LETTER = re.compile(r"[^\W\d_]")


def has_letters(text: bytes | None) -> bool:
    """Whether the text has a Unicode letter; number signs such as ``½`` are none."""
    found = LETTER.finditer(text.decode("utf-8", "replace")) if text else ()
    return any(match[0].isalpha() for match in found)


@dataclass
class Words:
    """The words of texts in one array of bytes: trigram numbers, and each word's first one, script and length."""

    trigrams: np.ndarray
    starts: np.ndarray
    scripts: np.ndarray
    lengths: np.ndarray


def split_words(text: bytes) -> Words:
    """Words are runs of letters; their trigrams include a blank on either side."""
    data = np.frombuffer(b" " + text.translate(LETTERS) + b"  ", np.uint8)
    inside = data != 32
    begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    middle = np.flatnonzero(inside)
    code = data[middle - 1].astype(np.uint32) * 65536 + data[middle].astype(np.uint32) * 256 + data[middle + 1]
    lengths = ends - begins
    starts = np.cumsum(lengths) - lengths
    scripts = np.maximum.reduceat(SCRIPT_OF_BYTE[data[middle]], starts) if len(starts) else np.empty(0, np.int8)
    return Words(code * np.uint32(2654435761) >> np.uint32(16), starts, scripts, lengths)


@dataclass
class LanguageModel:
    """``weights`` has a row for each hashed trigram, ``writes`` one for each script; columns are languages."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray

    def word_scores(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """A row of scores for each word, and the words' lengths in bytes."""
        scores, lengths = [np.empty((0, len(self.languages)), np.float32)], [np.empty(0, np.int64)]
        for piece in pieces(text, SCORED_BYTES):
            words = split_words(piece)
            if len(words.starts):
                found = np.add.reduceat(self.weights[words.trigrams], words.starts, axis=0)
                candidates = self.writes[words.scripts]
                candidates[~candidates.any(1)] = True
                scores.append(found - np.float32(WRONG_SCRIPT) * ~candidates)
                lengths.append(words.lengths)
        return np.concatenate(scores), np.concatenate(lengths)


def pieces(text: bytes, size: int):
    """Cut a long text at blanks after about ``size`` bytes, so that no word is cut."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def best_paths(scores: np.ndarray, ends: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best column for each row, where every change of column within a text costs ``penalty``.

    ``ends`` has the place after each text's last row. All texts advance together, one word a
    step, the longest first, so that those still open are always the first ones.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - np.concatenate([[0], ends[:-1]]))[order]
    path = np.zeros(len(scores), np.int8 if scores.shape[1] < 128 else np.int32)
    if not len(scores):
        return path
    open_texts = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    total = np.zeros((len(starts), scores.shape[1]), np.float32)
    best_before, stays = [], []
    for step, n in enumerate(open_texts):
        total = total[:n]
        best = total.argmax(1)
        top = total[np.arange(n), best][:, None]
        stay = total >= top - penalty
        total = np.where(stay, total, top - penalty) - top + scores[starts[:n] + step]
        best_before.append(best)
        stays.append(stay)
        if step + 1 == len(open_texts) or open_texts[step + 1] < n:
            closed = np.arange(open_texts[step + 1] if step + 1 < len(open_texts) else 0, n)
            path[starts[closed] + step] = total[closed].argmax(1)
    for step in range(len(open_texts) - 1, 0, -1):
        n = open_texts[step]
        now = path[starts[:n] + step]
        path[starts[:n] + step - 1] = np.where(stays[step][np.arange(n), now], now, best_before[step])
    return path


def label_texts(model: LanguageModel, texts: list[bytes | None], penalty: float = SWITCH_PENALTY) -> list[list]:
    """Four lists: each text's main language and its share of the letters, and the spans' languages and lengths.

    A text without letters, or null, is ``und`` with share 0 and no spans. Of languages with equal
    shares the one that was learned first in alphabetical order is the main one.
    """
    if not model.languages:
        return [[UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts], [[] for _ in texts]]
    found = [model.word_scores(t if has_letters(t) else b"") for t in texts]
    ends = np.cumsum([len(s) for s, _ in found])
    path = best_paths(np.concatenate([s for s, _ in found]), ends, penalty)
    main, share, spans, words = [], [], [], []
    for (scores, lengths), end in zip(found, ends):
        own = path[end - len(scores) : end]
        letters = np.bincount(own, lengths, len(model.languages))
        main.append(model.languages[int(letters.argmax())] if len(own) else UNKNOWN)
        share.append(float(letters.max() / letters.sum()) if len(own) else 0.0)
        begins = np.flatnonzero(np.diff(own, prepend=-1))
        spans.append([model.languages[i] for i in own[begins]])
        words.append(np.diff(begins, append=len(own)).tolist())
    return [main, share, spans, words]


def train(
    documents: DataFrame, text: str = "text", language: str = "lang", texts_each: int = 400, smoothing: float = 0.5
) -> LanguageModel:
    """Learn trigram shares from about ``texts_each`` texts of every language, all if there are fewer.

    The texts are picked by a hash of their content, in proportion to the language's number of
    texts. Rows with a null text or language take no part. No rows give a model without languages,
    which labels everything ``und``.
    """
    known = documents.where(f"{text} is not null and {language} is not null").select(text, language)
    sizes = known.groupBy(language).count()
    part = F.pmod(F.xxhash64(text, F.lit("language")), F.lit(1 << 20))
    chosen = known.join(F.broadcast(sizes), language).where(part * F.col("count") < F.lit(texts_each << 20))
    source = chosen.select(F.col(text).cast("binary"), F.col(language).cast("string").alias("language"))

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, 0):
                for t, name in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words = split_words(t)
                    both = np.concatenate([words.trigrams, BUCKETS + words.scripts.astype(np.int64)])
                    kept = total.setdefault(name, np.zeros(BUCKETS + len(SCRIPT_STARTS), np.int64))
                    kept += np.bincount(both, minlength=len(kept))
        for name, counts in total.items():
            places = np.flatnonzero(counts)
            columns = [pa.array([name] * len(places)), pa.array(places), pa.array(counts[places])]
            yield pa.RecordBatch.from_arrays(columns, names=["language", "place", "n"])

    counted = source.mapInArrow(count, "language string, place long, n long")
    rows = counted.groupBy("language", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["language"].unique())
    table = np.zeros((BUCKETS + len(SCRIPT_STARTS), len(languages)))
    table[rows["place"], [languages.index(x) for x in rows["language"]]] = rows["n"]
    trigrams, scripts = table[:BUCKETS] + smoothing, table[BUCKETS:]
    writes = scripts >= 0.01 * np.maximum(1, scripts.sum(0))
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(0)).astype(np.float32), writes)


def labeller(spark: SparkSession, model: LanguageModel):
    """A task's function from texts to the columns of :func:`label_texts`."""
    load = shared(spark, model)

    def start():
        own = load()
        return lambda texts: label_texts(own, texts)

    return start


def label(
    spark: SparkSession, documents: DataFrame, model: LanguageModel, keep: list[str], text: str = "text"
) -> DataFrame:
    """The ``keep`` columns with the main ``language``, its ``share`` of the letters, and the spans in order."""
    new = "language string, share double, span_languages array<string>, span_words array<long>"
    return with_text_columns(documents, text, labeller(spark, model), new, keep, LABELLED_BYTES)
