"""Running numpy or plain Python over whole texts inside Spark tasks, with bounded memory.

Texts travel as Arrow batches. A batch is cut into slices of a few megabytes of text, so that
the words of a slice, not of a whole batch, are in memory at once; a text is never cut.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from keyfold.session import scratch_path

SLICE_BYTES = 4 << 20

#: Lower-cases A-Z and turns every ASCII character that is no digit or letter into a blank.
PLAIN_WORDS = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)

Columns = list
Scorer = Callable[[list], Columns]


def text_slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``limit`` bytes of text each, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(lengths, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def with_text_columns(
    rows: DataFrame, text: str, make_scorer: Callable[[], Scorer], new: str, keep: list[str], limit: int = SLICE_BYTES
) -> DataFrame:
    """The ``keep`` columns of every row and the ``new`` ones computed from its text.

    ``make_scorer`` runs once per task and returns a function from a list of texts (UTF-8
    bytes, ``None`` for null) to one array or list per new column. ``new`` is a schema string.
    A kept column with the name of a new one gives way to it.
    """
    added: StructType = _parse_datatype_string(new)
    names = {f.name.lower() for f in added}
    keep = [c for c in keep if c.lower() not in names]
    source = rows.select(*[F.col(quoted(c)) for c in keep], F.col(quoted(text)).cast("binary").alias("text_bytes"))
    schema = StructType([*source.schema.fields[:-1], *added.fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        scorer, shape = make_scorer(), to_arrow_schema(added)
        for batch in batches:
            for part in text_slices(batch, len(keep), limit):
                found = scorer(part.column(len(keep)).to_pylist())
                columns = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(found, shape)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *columns], names=schema.names)

    return source.mapInArrow(run, schema)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def keep_texts(rows: DataFrame, text: str, make_judge: Callable[[], Scorer]) -> DataFrame:
    """The rows, with all their columns, whose text the judge marks true."""
    flag = "keep_text"
    while flag in {c.lower() for c in rows.columns}:
        flag += "_"
    judged = with_text_columns(rows, text, make_judge, f"{flag} boolean", rows.columns)
    return judged.where(flag).drop(flag)


def written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows once to a new folder in the cluster's shared storage and read them from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def shared(spark: SparkSession, model: object) -> Callable[[], object]:
    """Send a model of bounded size to all executors; the function returned gives a task its copy."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(sent.value)


def remainder(column: str, modulus: int):
    """crc32 of the column's text form, modulo ``modulus``: a stable split of rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus
