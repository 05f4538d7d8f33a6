"""Embedding vectors as whole numbers, on which sums and distances are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Each component x is floor(SCALE * x).
SCALE = 256
#: Larger components would let a sum over a long vector leave 64 bits.
LARGEST = 1 << 24


def integer_vectors(rows: DataFrame, vector_column: str, **columns: str) -> DataFrame:
    """`row`, the given columns under their new names, and `vector` (little-endian 32-bit
    whole numbers) for each row whose vector is complete.

    Rows with a null vector, an empty one, or a null, NaN, infinite or huge component
    (beyond 65,536) are left out. `row` numbers the rows of each partition without
    gaps from the partition's number times 2**33."""
    plain = rows.select(*[F.col(old).alias(new) for new, old in columns.items()], F.col(vector_column).cast("array<double>").alias("vector"))
    kept = list(columns)
    schema = T.StructType([T.StructField("row", T.LongType()), *[plain.schema[c] for c in kept], T.StructField("vector", T.BinaryType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            batch = batch.filter(pa.compute.greater(pa.compute.list_value_length(batch.column("vector")), 0))
            vectors = batch.column("vector")
            if not len(batch):
                continue
            starts = vectors.offsets.to_numpy().astype(np.int64)
            values = vectors.flatten().to_numpy(zero_copy_only=False)  # nulls read as NaN
            with np.errstate(over="ignore"):
                values = np.floor(values * SCALE)
            good = np.logical_and.reduceat(np.abs(values) <= LARGEST, starts[:-1] - starts[0])
            numbers = np.where(np.abs(values) <= LARGEST, values, 0).astype("<i4")
            packed = pa.Array.from_buffers(
                pa.binary(), len(batch), [None, pa.py_buffer(((starts - starts[0]) * 4).astype(np.int32)), pa.py_buffer(numbers)]
            ).filter(pa.array(good))
            rest = batch.filter(pa.array(good))
            ids = pa.array(np.arange(row, row + len(rest)))
            row += len(rest)
            yield pa.RecordBatch.from_arrays([ids, *[rest.column(c) for c in kept], packed], schema.names)

    return plain.mapInArrow(convert, schema)


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a table of 64-bit whole numbers, a row each."""
    return np.frombuffer(b"".join(vectors.to_pylist()), "<i4").reshape(len(vectors), -1).astype(np.int64)
