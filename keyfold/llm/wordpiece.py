"""Counting word pieces without building them, with a linear longest-match automaton.

Greedy tokenising takes the longest piece that begins a word, then the longest that begins the
rest, and so on. The automaton is a trie of all pieces with failure links. Where no piece goes on
with the next character, the link leads to the state for what remains of the characters read once
the pieces certain by then are taken off, and the number of those pieces is stored with the link.
Every character is thus read once, however long the pieces are.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from keyfold.llm.bpe import byte_characters
from keyfold.llm.texts import shared, with_text_columns

#: Runs of letters, single digits and runs of other marks.
WORDS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")
WORD_END = "</w>"
RUNS_KEPT = 200_000


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary of pieces with word ends in the given folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """Pieces as byte numbers; in a piece that ends a word the last byte counts 256 more."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special, byte, pieces = {t["content"] for t in content["added_tokens"]}, byte_characters(), []
    for piece in content["model"]["vocab"]:
        if piece not in special:
            found = [byte[c] for c in piece.removesuffix(WORD_END)]
            if piece.endswith(WORD_END):
                found[-1] += 256
            pieces.append(tuple(found))
    return pieces


@dataclass
class Automaton:
    """``step`` leads from ``state * 512 + symbol`` to the next state; 0 is the start, -1 a dead end."""

    step: dict[int, int] = field(default_factory=dict)
    link: list[int] = field(default_factory=lambda: [-1])
    taken: list[int] = field(default_factory=lambda: [0])

    def count(self, word: bytes) -> int:
        """Pieces of a word that isn't empty; 1 if the pieces can't make it up, as for an unknown word."""
        state, pieces, step = 0, 0, self.step
        for symbol in (*word[:-1], word[-1] + 256):
            while (following := step.get(state * 512 + symbol, -1)) < 0:
                if (following := self.link[state]) < 0:
                    return 1
                pieces += self.taken[state]
                state = following
            state = following
        while state:
            pieces += self.taken[state]
            if (state := self.link[state]) < 0:
                return 1
        return pieces


def build(pieces: list[tuple[int, ...]]) -> Automaton:
    """Add the pieces to a trie, then link its states from the shortest to the longest."""
    found, whole, rows = Automaton(), set(), [[(0, 0, 0)]]
    for piece in pieces:
        state = 0
        for depth, symbol in enumerate(piece):
            key = state * 512 + symbol
            if key not in found.step:
                found.step[key] = len(found.link)
                found.link.append(-1)
                found.taken.append(0)
                if len(rows) <= depth + 1:
                    rows.append([])
                rows[depth + 1].append((found.step[key], state, symbol))
            state = found.step[key]
        whole.add(state)
    for state, parent, symbol in (x for row in rows[1:] for x in row):
        if state in whole:
            found.link[state], found.taken[state] = 0, 1
            continue
        at, pieces_off = found.link[parent], found.taken[parent]
        while at >= 0 and at * 512 + symbol not in found.step:
            pieces_off += found.taken[at]
            at = found.link[at]
        if at >= 0:
            found.link[state], found.taken[state] = found.step[at * 512 + symbol], pieces_off
    return found


class RunCounts(dict):
    """Pieces of runs without white space, each counted when it first occurs; words don't cross runs."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton

    def __missing__(self, run: str) -> int:
        words = WORDS.findall(run.lower())
        self[run] = total = sum(self.automaton.count(w.encode()) for w in words)
        return total


def count_pieces(
    spark: SparkSession, rows: DataFrame, keep: list[str], text: str = "text", path: str | None = None
) -> DataFrame:
    """The ``keep`` columns and ``n_pieces`` of every row: greedy longest pieces of its lower-cased words.

    Null, empty and blank texts have none.
    """
    load = shared(spark, build(read_pieces(path or vocabulary_path())))

    def start():
        counts = RunCounts(load())

        def score(texts):
            if len(counts) > RUNS_KEPT:
                counts.clear()
            split = ((t or b"").decode("utf-8", "replace").split() for t in texts)
            return [np.array([sum(map(counts.__getitem__, runs)) for runs in split], np.int64)]

        return score

    return with_text_columns(rows, text, start, "n_pieces long", keep)
