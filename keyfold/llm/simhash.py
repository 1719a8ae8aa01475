"""SimHash near-duplicates: fingerprints, links within a bit distance, and groups.

The 64 bits are cut into ``radius + 2`` blocks. Fingerprints that differ in at most ``radius``
bits agree in two blocks at least, so each fingerprint goes to one shard for every pair of
blocks, and near fingerprints meet in a shard. A shard is searched with a BK-tree: children are
keyed by their Hamming distance to the parent, and a search follows only the edges whose
distance can still lie within the radius. The tree stays in the task that owns its shard; it
isn't broadcast, as all trees together are as large as the corpus is long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.graph import components
from keyfold.llm.texts import with_text_columns, written

HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """SimHash of the text's word shingles, as an unsigned number.

    Words are runs without ASCII white space, A-Z lower-cased; every shingle counts as often as
    it occurs. A shorter text is one shingle; a text without words, or null, gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, shingles)), np.uint64)
    ones = sum(
        np.unpackbits(hashes[i : i + HASHES_AT_ONCE, None].view(np.uint8), axis=1, bitorder="little").sum(0, np.int64)
        for i in range(0, len(hashes), HASHES_AT_ONCE)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(rows: DataFrame, keep: list[str], text: str = "text", width: int = 3) -> DataFrame:
    """The ``keep`` columns and ``fingerprint`` (a signed 64-bit number) of every row."""

    def scorer():
        return lambda texts: [np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64)]

    return with_text_columns(rows, text, scorer, "fingerprint long", keep)


class BKTree:
    """Unsigned fingerprints; a node's children are keyed by their Hamming distance to it."""

    def __init__(self, radius: int):
        self.radius, self.values, self.children = radius, [], []

    def near(self, value: int) -> list[int]:
        """Places of all values within the radius, in the order in which they were added."""
        found, open_nodes, radius = [], [0] if self.values else [], self.radius
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in self.children[node].items():
                if -radius <= edge - distance <= radius:
                    open_nodes.append(child)
        return sorted(found)

    def add(self, value: int) -> None:
        node, new = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while new:
            below = self.children[node]
            distance = (self.values[node] ^ value).bit_count()
            if distance not in below:
                below[distance] = new
                return
            node = below[distance]


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join exactly the values that chains of near pairs join, at most one for each value and tree."""
    tree, group = BKTree(radius), []

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, value in enumerate(values):
        group.append(i)
        for j in tree.near(value):
            if (r := root(j)) != root(i):
                yield values[j], value
                group[root(i)] = r
        tree.add(value)


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a, b`` between different fingerprints; their components are those of all near pairs."""
    size = -(-64 // (radius + 2))
    blocks = [((1 << 64) - 1 >> max(0, 64 - size * (i + 1))) & ~((1 << size * i) - 1) for i in range(radius + 2)]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("fingerprint")
    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("k"), value.bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(signed)]))
    spread = prints.select("fingerprint").distinct().select("fingerprint", shards.alias("s")).select("fingerprint", "s.*")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _groups(batches):
            if len(shard) > 1:
                found = np.array(list(shard_links(shard, radius)), np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return spread.repartition("k", "v").sortWithinPartitions("k", "v").mapInArrow(search, "a long, b long")


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[int]]:
    """Fingerprints, unsigned, of each run of rows with the same shard; runs may go on in the next batch."""
    held, last = [], None
    for batch in batches:
        value, k, v = (c.to_numpy() for c in batch.columns)
        edges = [0, *(np.flatnonzero((np.diff(k) != 0) | (np.diff(v) != 0)) + 1).tolist(), len(k)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                if (k[start], v[start]) != last:
                    if held:
                        yield held
                    held, last = [], (k[start], v[start])
                held += value[start:end].view(np.uint64).tolist()
    if held:
        yield held


def near_duplicate_groups(
    spark: SparkSession, rows: DataFrame, row_id: str = "doc_id", text: str = "text", width: int = 3, radius: int = 3
) -> DataFrame:
    """``row_id, fingerprint, component_id`` for every row.

    Rows are linked if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest id that can be reached over links (null ids don't count; null if there is no other).
    Equal texts meet as one fingerprint, so copies cost no pairs.
    """
    prints = written(spark, fingerprints(rows, [row_id], text, width), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(row_id).alias("first_id"), F.count("*").alias("n"))
    roots = components(spark, links(first, radius))
    linked = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(row_id, "fingerprint", "component_id")


def one_of_each_group(
    spark: SparkSession, rows: DataFrame, row_id: str = "doc_id", text: str = "text", width: int = 3, radius: int = 3
) -> DataFrame:
    """The rows, with all their columns, less near-duplicates: of every group the row with the smallest id stays.

    Of rows that repeat an id one stays. Rows without an id can't be told apart, so all of them stay.
    """
    groups = written(spark, near_duplicate_groups(spark, rows, row_id, text, width, radius), "groups")
    kept = rows.join(groups.where(f"{row_id} != component_id").select(row_id).distinct(), row_id, "left_anti")
    repeated = groups.where(f"{row_id} is not null").groupBy(row_id).count().where("count > 1").select(row_id)
    if not repeated.isEmpty():
        once = kept.join(repeated, row_id, "left_semi").dropDuplicates([row_id])
        kept = kept.join(repeated, row_id, "left_anti").unionByName(once)
    return kept.select(rows.columns)
