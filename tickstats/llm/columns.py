"""Text columns as flat byte arrays, the form in which the operators here work
on a whole Arrow batch at once instead of row by row."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def id_and_text(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the id and the text, as `doc_id` and `text`; a null text reads as empty."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return rows.select(F.col(id_column).alias("doc_id"), text.alias("text"))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder (a URI) below the one that driver and executors share."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    if "://" not in root:  # Spark writes local folders as file:/path
        root = "file://" + os.path.abspath(root.removeprefix("file:"))
    return f"{root}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """`rows` written to a new folder (by default below the shared one) and read again: lineage ends here as with a
    checkpoint, but Parquet takes a fraction of the space."""
    session = rows.sparkSession
    folder = folder or shared_folder(session, "rows")
    # What was shuffled for the rows isn't needed once they are written, and would fill the disks of later steps.
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = session.conf.get(setting)
    session.conf.set(setting, "true")
    try:
        rows.write.option("compression", "zstd").parquet(folder)
    finally:
        session.conf.set(setting, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class Steps:
    """Tables that an operator stores for its own steps, by name, and deletes once no later step reads them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = shared_folder(spark, "steps")
        self.names: set[str] = set()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        self.names.add(name)
        return stored(rows, f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that `store` wrote.  What is still to be computed must not depend on them."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            self.names.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(conf).delete(path, True)


def with_id(rows: DataFrame, *fields: str) -> T.StructType:
    """The schema `doc_id` (typed as in rows) followed by fields like "score double"."""
    return T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(", ".join(fields))])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls in one array, and
    where each row starts in it, with the end of the last row."""
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    starts = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def chunks(column: pa.Array, size: int = 1 << 18) -> Iterator[pa.Array]:
    """The column in slices of about `size` bytes, at least a row each, to bound what is derived per byte."""
    starts = flat_bytes(column)[1]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, side="right")) - 1)
        yield column.slice(first, last - first)
        first = last


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by the column `key`, in tables that hold all rows of each key in them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if held and cut == 0 and len(keys) and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        if len(keys):
            held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def gather(values: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of `values` (run i is starts[i]:starts[i+1]) laid one after another
    in the order `wanted`, and where each begins, with the end of the last."""
    lengths = np.diff(starts)[wanted]
    begins = np.concatenate(([0], np.cumsum(lengths)))
    where = np.repeat(starts[wanted] - begins[:-1], lengths) + np.arange(begins[-1])
    return values[where], begins


def binary_rows(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column whose row i is the bytes of values[starts[i]:starts[i+1]]."""
    offsets = (np.asarray(starts) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    rows = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return rows.cast(pa.binary())


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit moves about half of the output bits."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def hashed_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word (a run without ASCII white space) of the rows
    that `starts` cuts `data` into, and where each row's words start, with the end.

    A word's hash is the mixed sum of byte hash times place hash, so all are had at once."""
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = starts[(starts > 0) & (starts < len(data))]
    first[inner] = solid[inner]
    begins = np.flatnonzero(first)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    sizes = np.diff(np.append(begins, len(data)))
    place = np.arange(begins[0], len(data)) - np.repeat(begins, sizes)
    weights = mix(np.arange(1, int(sizes.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    values = _BYTE_HASH[data[begins[0] :]] * weights[place]
    values[~solid[begins[0] :]] = 0
    return mix(np.add.reduceat(values, begins - begins[0])), np.searchsorted(begins, starts)
