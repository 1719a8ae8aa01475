"""Token ids of a vocabulary whose pieces mark the ends of words; each distinct word is encoded once.

Texts are cut at ASCII white space, which no token crosses. Arrow finds the distinct parts of a
slice of texts, Python encodes those that are new, and Arrow puts the ids back in their places.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from keyfold.llm.bpe import byte_characters, check_merge_order
from keyfold.llm.texts import with_text_columns
from keyfold.llm.wordpiece import WORD_END, vocabulary_path

#: English endings, runs of letters, single digits, runs of other marks.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Stands for the end of a word; no UTF-8 text holds this byte.
END_BYTE = b"\xff"
WORDS_KEPT = 300_000


class WordEncoder:
    """Ids of texts by the content of a tokenizer file; ``end`` is added to each text, unless it is None."""

    def __init__(self, model: str, end: int | None = None):
        import regex
        import tiktoken

        content, byte = json.loads(model), byte_characters()
        check_merge_order(content["model"])
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {}
        for piece, i in content["model"]["vocab"].items():
            if piece not in self.special:
                whole = piece.endswith(WORD_END)
                ranks[bytes(byte[c] for c in piece.removesuffix(WORD_END)) + END_BYTE * whole] = i
        merges = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        self.merge = merges._core_bpe.encode_single_piece
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.end, self.known = end, {}

    def ids_of_word(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = self.known[word] = array("i", self.merge(word.encode() + END_BYTE)).tobytes()
        return found

    def ids_of(self, part: str) -> bytes:
        """Ids, as 32-bit numbers, of a part of a text; special tokens written out in it get their own."""
        if self.specials and "<" in part and len(pieces := self.specials.split(part)) > 1:
            return b"".join(array("i", [self.special[p]]).tobytes() if p in self.special else self.ids_of(p) for p in pieces)
        # A capital sigma has one lower-case form here, wherever it stands in a word.
        plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        if plain.isalpha():
            return self.ids_of_word(plain)
        if plain[-1:] in ".," and plain[:-1].isalpha():
            return self.ids_of_word(plain[:-1]) + self.ids_of_word(plain[-1])
        return b"".join(map(self.ids_of_word, self.words.findall(plain)))

    def encode(self, texts: list[bytes | None]) -> list[pa.ListArray]:
        """One column: the ids of each text; a null text is empty."""
        split = pc.ascii_split_whitespace(pa.array([(t or b"").decode("utf-8", "replace") for t in texts], pa.string()))
        parts = split.values.dictionary_encode()
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        ids = list(map(self.ids_of, parts.dictionary.to_pylist()))
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        table = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        found = table.take(parts.indices)
        offsets = found.offsets.to_numpy()[split.offsets.to_numpy()]
        values = found.values.to_numpy()
        if self.end is not None:
            values = np.insert(values, offsets[1:], self.end)
            offsets = offsets + np.arange(len(offsets), dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))]


def encoder(spark: SparkSession, path: str | None = None, end: int | None = None) -> Callable[[], Callable]:
    """A task's function from texts to a column of their ids; ``end`` is added to each text if given.

    ``path`` names a tokenizer file with word ends, by default the one in the folder that TOKENIZER_DIR names.
    """
    with open(path or vocabulary_path(), encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    return lambda: WordEncoder(model.value, end).encode


def encode(
    spark: SparkSession, rows: DataFrame, keep: list[str], text: str = "text", path: str | None = None,
    end: int | None = None,
) -> DataFrame:
    """The ``keep`` columns and ``ids`` of every row: the ids of its whole text, then ``end`` if given.

    A null text is taken as empty.
    """
    return with_text_columns(rows, text, encoder(spark, path, end), "ids array<int>", keep)
