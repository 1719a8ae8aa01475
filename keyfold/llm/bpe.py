"""Byte-level BPE encoding and decoding over tables of distinct words.

Texts are split where a non-blank character is followed by white space; no token ever crosses
such a place. Each distinct word (with the white space before it) is encoded once and its ids
are joined back by position. Ids are decoded by taking their pieces from the table of pieces.

Each task keeps its own table of words. One table for the whole corpus would have to be joined
to every word position, a shuffle of several times the input, to save little encoding.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyfold.llm.texts import quoted, with_text_columns

#: White space, then other characters. Python also counts \x1c-\x1f as white space; Unicode doesn't.
WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: The pieces that byte-level tokenizers of this kind split words into before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text encoded and rows decoded at once.
ENCODED_BYTES, ROWS_DECODED = 1 << 20, 500
#: Words that a task remembers; beyond that it starts anew.
WORDS_KEPT = 200_000


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in the given folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, and that byte.

    Printable Latin-1 characters stand for themselves, the other bytes for 256, 257 and so on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def piece_table(model: str) -> list[bytes]:
    """The bytes of every id of a tokenizer file's content."""
    content = json.loads(model)
    pieces = {i: piece for piece, i in content["model"]["vocab"].items()}
    byte, special = byte_characters(), {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    return [
        special[i] if i in special else bytes(byte[c] for c in pieces.get(i, ""))
        for i in range(max([*pieces, *special]) + 1)
    ]


class WordTable:
    """Token ids of words, each encoded when it first occurs."""

    def __init__(self, model: str):
        import tiktoken

        pieces, content = piece_table(model), json.loads(model)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {piece: i for i, piece in enumerate(pieces) if i not in self.special.values()}
        check_merge_order(content["model"])
        self.encoding = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=self.special)
        self.ids: dict[str, bytes] = {}

    def ids_of(self, word: str) -> list[int]:
        if any(s in word for s in self.special):
            return self.encoding.encode(word, allowed_special="all")
        return self.encoding.encode_ordinary(word)

    def encode(self, texts: list[bytes | None]) -> list[pa.ListArray]:
        """One column: the ids of each text; a null text is empty."""
        split = [WORDS.findall((t or b"").decode("utf-8", "replace")) for t in texts]
        if len(self.ids) > WORDS_KEPT:
            self.ids.clear()
        for word in set().union(*split) - self.ids.keys():
            self.ids[word] = array("i", self.ids_of(word)).tobytes()
        joined = [b"".join(map(self.ids.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *(len(x) // 4 for x in joined)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(joined), np.int32)))]


def check_merge_order(model: dict) -> None:
    """Stop if a vocabulary's ids don't rise in the order of its merges, as the encoder takes ids for ranks."""
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this tokenizer's pieces don't follow the order of its merges")


def encode(
    spark: SparkSession, rows: DataFrame, keep: list[str], text: str = "text", model_path: str | None = None
) -> DataFrame:
    """The ``keep`` columns and ``ids`` of every row, as the tokenizer file encodes the whole text.

    No special tokens are added; one that is written out in a text gets its own id. A null text
    is taken as empty and gives no ids.
    """
    with open(model_path or tokenizer_path(), encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    return with_text_columns(rows, text, lambda: WordTable(model.value).encode, "ids array<int>", keep, ENCODED_BYTES)


def decode(spark: SparkSession, rows: DataFrame, ids: str = "ids", model_path: str | None = None) -> DataFrame:
    """All columns and ``decoded``: the text that the ids stand for, special tokens included.

    Bytes that form no character give the replacement character. Null ids give null.
    """
    with open(model_path or tokenizer_path(), encoding="utf-8") as file:
        pieces = spark.sparkContext.broadcast(piece_table(file.read()))
    kept = [c for c in rows.columns if c.lower() != "decoded"]
    source = rows.select(*[F.col(quoted(c)) for c in kept])
    schema = StructType([*source.schema.fields, StructField("decoded", StringType())])
    place = [c.lower() for c in kept].index(ids.lower())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces.value, pa.large_binary())
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_DECODED):
                part = batch.slice(start, ROWS_DECODED)
                texts = pa.array(decoded(part.column(place), table), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=schema.names)

    return source.mapInArrow(run, schema)


def decoded(ids: pa.ListArray, table: pa.Array) -> Iterator[str | None]:
    """The text of each list of ids."""
    for one in ids:
        if one.values is None:
            yield None
        else:
            found = table.take(one.values)
            start, end = (np.frombuffer(found.buffers()[1], np.int64)[[found.offset, found.offset + len(found)]])
            yield found.buffers()[2][start:end].to_pybytes().decode("utf-8", "replace") if end > start else ""
