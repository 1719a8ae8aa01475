"""The trie of conversations that begin alike, and what sharing their beginnings would save.

Conversations with the same first turns share a node. Each node's leaves and savings cover all nodes
below it, however deep. They come from an Euler tour: the tour enters every node, goes through its
children and leaves it, which makes one long list; a node's subtree is what lies between its two places.

No step needs a whole conversation, all children of a node or all members of it in one task: rows are
dealt out in ranges, so a long group spans several, and totals of the earlier ranges are added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.list_ranking import WALKED, sums_before
from keyfold.llm.texts import quoted, written


@dataclass
class Trie:
    """``nodes`` has one row per node; ``ends`` the node (``node``) at which each conversation (``conv_id``) ends."""

    nodes: DataFrame
    ends: DataFrame


def in_ranges(spark: SparkSession, rows: DataFrame, *order: str) -> DataFrame:
    """The rows with the number of their ``range``; ranges are of similar size and follow the order given."""
    numbered = rows.withColumn("row", F.monotonically_increasing_id())  # tells repeated rows apart
    ranges = numbered.repartitionByRange(*order, "row").withColumn("range", F.spark_partition_id())
    return written(spark, ranges, "ranges")


def running(
    rows: DataFrame, group: str, order: list[str], values: dict[str, Column],
    total: Callable[[Column], Column], plus: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running totals in a group, this row included, to rows dealt out by ``in_ranges``."""
    inside = Window.partitionBy(group, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, "range").agg(*[total(v).alias(f"sum_{k}") for k, v in values.items()])
    sums = sums.select(group, "range", *[total(F.col(f"sum_{k}")).over(earlier).alias(f"sum_{k}") for k in values])
    found = rows.withColumns({k: total(v).over(inside) for k, v in values.items()})
    found = found.join(sums.where(F.col(f"sum_{next(iter(values))}").isNotNull()), [group, "range"], "left")
    whole = {k: F.when(F.col(f"sum_{k}").isNull(), F.col(k)).otherwise(plus(F.col(k), F.col(f"sum_{k}"))) for k in values}
    return found.withColumns(whole).drop(*[f"sum_{k}" for k in values])


def numbered(spark: SparkSession, rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with their ``position`` in the group, from 1 on; nulls come first, equal rows in any order."""
    ranges = in_ranges(spark, rows, group, *order)
    found = running(ranges, group, [*order, "row"], {"position": F.lit(1)}, F.sum, lambda a, b: a + b)
    return found.drop("row")


def build(
    spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, walked: int = WALKED
) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id, turn, role, text``) and ``conversations`` (``conv_id``).

    Turns follow each other by ``turn``, nulls first, then by role and text; repeated rows are turns of
    their own. A null role or text is empty. Rows without a ``conv_id`` belong to no conversation.
    Conversations without turns end at the root. No conversations give no nodes.

    A node has ``node`` (a number of its own), ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` and ``n_children``. ``n_leaves`` and ``saved_tokens`` cover its subtree:
    the nodes without children, and the words that are repeated by every member but one.
    """
    texts = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    steps = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(*texts).alias("a"), F.xxhash64(F.lit(1), *texts).alias("b"),
        F.regexp_count(texts[1], F.lit(r"[^ \t-\r]+")).cast("long").alias("words"), *[t.alias(c) for t, c in zip(texts, ("role", "text"))],
    )
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where(F.col("conv_id").isNotNull()))
    steps = written(spark, numbered(spark, steps, "conv_id", ["turn", "role", "text"]).drop("role", "text"), "turns")
    # A sequence of turns is known by two 64-bit sums (XOR) of its turns' hashes, each with its position.
    own = {"a": F.xxhash64("a", "position"), "b": F.xxhash64("b", "position")}
    steps = steps.withColumns(own)
    sums = {"sum_of_a": F.col("a"), "sum_of_b": F.col("b")}
    paths = running(steps, "conv_id", ["position"], sums, F.bit_xor, lambda x, y: x.bitwiseXOR(y)).select(
        "conv_id", F.col("position").alias("depth"), F.col("sum_of_a").alias("a"), F.col("sum_of_b").alias("b"),
        F.col("sum_of_a").bitwiseXOR(F.col("a")).alias("parent_a"), F.col("sum_of_b").bitwiseXOR(F.col("b")).alias("parent_b"), "words",
    )
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", *[zero.alias(c) for c in ("depth", "a", "b", "parent_a", "parent_b", "words")])
    paths = written(spark, paths.unionByName(roots), "paths")
    nodes = paths.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "words")],
    )
    nodes = written(spark, nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct("depth", "a", "b"), "depth").alias("last")).select("conv_id", "last.*")
    ends = last.join(nodes.select("depth", "a", "b", "node"), ["depth", "a", "b"]).select("node", "conv_id")
    return Trie(with_subtrees(spark, nodes, walked), written(spark, ends, "ends"))


def with_subtrees(spark: SparkSession, nodes: DataFrame, walked: int) -> DataFrame:
    """Link nodes to their parents and add what their subtrees hold."""
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    tree = written(spark, nodes.join(parents, ["depth", "parent_a", "parent_b"], "left"), "tree")
    ranges = in_ranges(spark, tree.where("parent IS NOT NULL").select("parent", "node"), "parent", "node")
    firsts = ranges.groupBy("parent", "range").agg(F.min("node").alias("first"), F.count("*").alias("n"))
    later = firsts.select("parent", "range", F.lead("first").over(Window.partitionBy("parent").orderBy("range")).alias("later"))
    following = F.lead("node").over(Window.partitionBy("parent", "range").orderBy("node"))
    siblings = ranges.withColumn("sibling", following).join(later, ["parent", "range"])
    siblings = siblings.select("node", F.coalesce("sibling", "later").alias("sibling"))
    children = firsts.groupBy(F.col("parent").alias("node")).agg(F.min("first").alias("child"), F.sum("n").alias("n_children"))
    tree = written(spark, tree.join(siblings, "node", "left").join(children, "node", "left"), "tree")

    def entering(node: str) -> Column:
        return F.col(node) * 2

    def leaving(node: str) -> Column:
        return F.col(node) * 2 + 1

    zero = F.lit(0).cast("long")
    enter = F.struct(
        entering("node").alias("id"), F.coalesce(entering("child"), leaving("node")).alias("next"),
        F.col("child").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    leave = F.struct(
        leaving("node").alias("id"), F.coalesce(entering("sibling"), leaving("parent")).alias("next"),
        zero.alias("n_leaves"), zero.alias("saved_tokens"),
    )
    weights = ["n_leaves", "saved_tokens"]
    places = sums_before(spark, tree.select(F.inline(F.array(enter, leave))), weights, walked)
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    subtrees = places.groupBy(F.shiftright("id", 1).alias("node")).agg(*[F.sum(F.col(w) * sign).alias(w) for w in weights])
    return tree.join(subtrees, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), *weights
    )


def digests_of_ends(spark: SparkSession, trie: Trie) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids of the conversations that end at a node, ascending, joined by commas.

    Nodes at which none ends have no row. Every range of ids is joined to one text by itself; only these
    texts pass through the hash one after the other.
    """
    ranges = in_ranges(spark, trie.ends, "node", "conv_id")
    texts = ranges.groupBy("node", "range").agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found = []
            for new, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if new == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    found.append((node, digest.hexdigest()))
                node, digest = new, hashlib.sha256(ids.encode())
            yield rows_of(found)
        if digest:
            yield rows_of([(node, digest.hexdigest())])

    def rows_of(found: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["node", "ends_sha256"])

    ordered = texts.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInArrow(run, "node long, ends_sha256 string")
