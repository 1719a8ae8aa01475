"""Packing token ids into as few sequences of a fixed length as possible, by hierarchical best-fit.

Every task packs its own pieces, the longest first, each into the fullest sequence that has room.
Sequences that are nearly full are done. Those with room left are taken as items themselves: a few
thousand of them at a time meet in one task and are packed again, and so on up a tree, until all
that is left fits in one task or nothing more can be joined. Few ids are thus moved between tasks,
and no task ever holds more than a bounded number of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from keyfold.llm.texts import quoted, written

#: Token ids that a task packs at once.
IDS_AT_ONCE = 2 << 20
ROWS_AT_ONCE = 1000
#: A sequence with at most this share of its places free is done.
NEARLY_FULL = 1 / 512
#: Another round must save at least this share of the sequences that have room left.
LEAST_GAIN = 0.01
ADDED = {"piece", "start", "offset", "ids", "sequence_id", "sequence_length"}


def best_fit(sizes: list[int], capacity: int) -> np.ndarray:
    """The bin of each item: the largest items go first, each into the fullest bin that has room for it."""
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, opened = 0, 0  # bit r of free is set if a bin has r places left
    place = np.empty(len(sizes), np.int64)
    for i in np.argsort(-np.asarray(sizes, np.int64), kind="stable").tolist():
        size = sizes[i]
        if fitting := free >> size:
            left = size + (fitting & -fitting).bit_length() - 1
            found = bins[left].pop()
            if not bins[left]:
                free ^= 1 << left
        else:
            left, found, opened = capacity, opened, opened + 1
        left -= size
        bins[left].append(found)
        free |= 1 << left
        place[i] = found
    return place


def cut(kept: list[pa.Array], ids: pa.ListArray, capacity: int) -> tuple[np.ndarray, list[pa.Array]]:
    """Offsets that put each piece in a list of its own, and the columns of the pieces. The last column holds ids."""
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    counts = np.maximum(1, -(-lengths // capacity))
    row = np.repeat(np.arange(len(ids)), counts)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = piece * capacity
    ends = np.cumsum([0, *np.minimum(lengths[row] - start, capacity)])
    pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.flatten())
    numbers = pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(np.zeros(len(row)), pa.int32())
    return np.arange(len(row) + 1), [*(c.take(pa.array(row)) for c in kept), *numbers, pieces]


def join(items: pa.ListArray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Pack lists of pieces into as few lists as best-fit finds.

    Returns each new list's number of ids, the lists' offsets and the columns of their pieces.
    """
    place = best_fit(np.diff(ids_before(items.values.flatten())[items.offsets.to_numpy()]).tolist(), capacity)
    order = np.argsort(place, kind="stable")
    items = items.take(pa.array(order))
    offsets = items.offsets.to_numpy()[np.flatnonzero(np.diff(place[order], prepend=-1, append=len(order)))]
    columns = items.values.flatten()
    before = ids_before(columns)
    columns[-2] = pa.array(before[:-1] - np.repeat(before[offsets[:-1]], np.diff(offsets)), pa.int32())
    return np.diff(before[offsets]), offsets, columns


def ids_before(columns: list[pa.Array]) -> np.ndarray:
    """How many ids lie before each piece, and how many there are."""
    return np.cumsum([0, *columns[-1].value_lengths().to_numpy()])


def pack(spark: SparkSession, rows: DataFrame, capacity: int, ids: str = "ids") -> DataFrame:
    """One row per piece: the columns of its row, ``piece, start, ids`` and its place, ``sequence_id, offset``.

    ``sequence_length`` counts all ids of the sequence.
    Only rows of more than ``capacity`` ids are cut, into pieces of that length and a last one that
    may be shorter; ``piece`` numbers them and ``start`` counts the row's ids before it. The pieces of
    a sequence lie without gaps from offset 0 on. Rows without ids, null ones too, give an empty
    piece, repeated rows are packed each, and an empty table gives no rows. A column with the name of
    a new one gives way to it.
    """
    kept = [F.col(quoted(c)) for c in rows.columns if c.lower() not in {*ADDED, ids.lower()}]
    source = rows.select(*kept, F.col(quoted(ids)).cast("array<int>"))
    return _pack(spark, source, lambda: lambda found: found, capacity)


def pack_texts(
    spark: SparkSession, rows: DataFrame, encoder: Callable[[], Callable], capacity: int, keep: list[str], text: str = "text"
) -> DataFrame:
    """The same for texts, whose ids are worked out where they are packed; of the row only ``keep`` is returned.

    ``encoder`` runs once per task and returns a function from texts (UTF-8 bytes, None for null) to a list
    with their column of ids.
    """
    source = rows.select(*[F.col(quoted(c)) for c in keep if c.lower() not in ADDED], F.col(quoted(text)).cast("binary"))

    def start():
        encode = encoder()
        return lambda texts: encode(texts.to_pylist())[0]

    return _pack(spark, source, start, capacity)


def _pack(spark: SparkSession, source: DataFrame, encoder: Callable[[], Callable], capacity: int) -> DataFrame:
    """Pack what the task's ``encoder`` makes of the last column."""
    numbers = [StructField("piece", IntegerType()), StructField("start", LongType()), StructField("offset", IntegerType())]
    piece = StructType([*source.schema.fields[:-1], *numbers, StructField("ids", ArrayType(IntegerType()))])
    schema = StructType([StructField("sequence_id", LongType()), StructField("sequence_length", IntegerType()), *piece.fields])

    def packer(start_task: Callable) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark.sql.pandas.types import to_arrow_schema

            fields = list(to_arrow_schema(piece))

            def lists(offsets: np.ndarray, columns: list[pa.Array]) -> pa.ListArray:
                columns = [c.cast(f.type) for c, f in zip(columns, fields)]
                return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=fields))

            def packed() -> Iterator[pa.RecordBatch]:
                lengths, offsets, columns = join(pa.concat_arrays(waiting), capacity)
                counts = np.diff(offsets)
                number = pa.array(np.repeat(np.arange(done, done + len(counts)), counts))
                found = [number, pa.array(np.repeat(lengths, counts), pa.int32()), *columns]
                rows = pa.RecordBatch.from_arrays(found, names=schema.names)
                for start in range(0, rows.num_rows, ROWS_AT_ONCE):
                    yield rows.slice(start, ROWS_AT_ONCE)

            pieces_of, waiting, size, done = start_task(), [], 0, 0
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    offsets, columns = pieces_of(batch.slice(start, ROWS_AT_ONCE))
                    waiting.append(lists(offsets, columns))
                    size += int(ids_before(columns)[-1])
                    if size >= IDS_AT_ONCE:
                        yield from packed()
                        done += sum(map(len, waiting))
                        waiting, size = [], 0
            if waiting:
                yield from packed()

        return run

    def first():
        ids_of = encoder()
        return lambda batch: cut(batch.columns[:-1], ids_of(batch.columns[-1]), capacity)

    def gathered(batch: pa.RecordBatch) -> tuple[np.ndarray, list[pa.Array]]:
        return np.cumsum([0, *batch.column(0).value_lengths().to_numpy()]), batch.column(0).flatten().flatten()

    # A sequence is numbered by its round, its task and its place there.
    number = F.spark_partition_id().cast("long") * (1 << 32) + F.col("sequence_id")
    has_room = F.col("sequence_length") < capacity * (1 - NEARLY_FULL)
    left, done, before, tasks = source.mapInArrow(packer(first), schema), [], None, 0
    while True:
        packed = written(spark, left.withColumn("sequence_id", number + F.lit(len(done) << 56)), "sequences")
        count = packed.where(has_room).agg(F.count_distinct("sequence_id")).first()[0]
        if count == 0 or tasks == 1 or before and count > (1 - LEAST_GAIN) * before:
            break
        done.append(packed.where(~has_room))
        before, tasks = count, -(-count * capacity // IDS_AT_ONCE)
        open_ones = packed.where(has_room).groupBy("sequence_id").agg(F.collect_list(F.struct(*map(quoted, piece.names))).alias("pieces"))
        left = open_ones.select("pieces").repartition(tasks).mapInArrow(packer(lambda: gathered), schema)
    return reduce(DataFrame.unionByName, done, packed)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``length`` and ``ids_crc32``, the CRC-32 of their ids as little-endian 32-bit numbers, for ``ids``."""
    schema = StructType([*pieces.drop("ids").schema.fields, StructField("length", LongType()), StructField("ids_crc32", LongType())])
    names = [*pieces.drop("ids").columns, "ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.columns[-1]
            ends = np.cumsum([0, *ids.value_lengths().to_numpy()])
            values = ids.flatten().to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
            columns = [*batch.columns[:-1], pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return pieces.select(*map(quoted, names)).mapInArrow(run, schema)
