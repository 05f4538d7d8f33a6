"""Exact duplicate removal by Grace hashing over complete texts."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterator
from sys import getsizeof
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_OUT = 16
ROWS_PER_BATCH = 1_000


def normal_text(text: Column) -> Column:
    """The text that duplicates share: each run of ASCII white space is one space."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _smaller(a: tuple, b: tuple) -> tuple:
    """Of two records of one text, that with the smaller id (null ids last, then
    the smaller `_tie`), with the rows of both."""
    rank = lambda record: (record[2] is None, 0 if record[2] is None else record[2], record[3])
    first = a if rank(a) <= rank(b) else b
    return (first[0], a[1] + b[1], *first[2:])


def grace_groups(records: Iterator[tuple], memory: int, level: int = 0) -> Iterator[tuple]:
    """One record per distinct text (the first field), merged by `_smaller`.

    Texts enter a hash table (a dict: open addressing, and keys are compared in
    full) until its records take `memory` bytes, all fields counted. Records of further texts go to spill
    files by another hash of the text, and each file is then grouped alike. A
    text's copies never fill the table, so recursion ends whatever the skew.
    Spill files have no name and vanish with the task."""
    table: dict = {}
    spilled: list[BinaryIO | None] = [None] * FAN_OUT
    used = 0
    for record in records:
        text = record[0]
        held = table.get(text)
        if held is not None:
            table[text] = _smaller(held, record)
        elif used < memory:
            table[text] = record
            used += 300 + sum(map(getsizeof, record))  # every field, and its place in the table
        else:
            bucket = hash((level, text)) % FAN_OUT
            if spilled[bucket] is None:
                spilled[bucket] = tempfile.TemporaryFile()
            pickle.dump(record, spilled[bucket])
    yield from table.values()
    table.clear()
    for file in filter(None, spilled):
        file.seek(0)
        yield from grace_groups(_records(file), memory, level + 1)
        file.close()


def _records(file: BinaryIO) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _grouping(schema: pa.Schema, memory: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A part of a batch at a time, as Python objects take far more room than the batch.
        parts = (batch.slice(i, ROWS_PER_BATCH) for batch in batches for i in range(0, len(batch), ROWS_PER_BATCH))
        rows = (row for part in parts for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        kept = []
        for record in grace_groups(rows, memory):
            kept.append(record)
            if len(kept) == ROWS_PER_BATCH:
                yield _batch(kept, schema)
                kept = []
        if kept:
            yield _batch(kept, schema)

    return group


def _batch(records: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*records, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _distinct(rows: DataFrame, memory: int) -> DataFrame:
    """`rows` (text, rows, id, tie, more) grouped by text: first within each task, so
    that a text which fills a third of the table is shuffled once per task, then across tasks."""
    from pyspark.sql.pandas.types import to_arrow_schema

    group = _grouping(to_arrow_schema(rows.schema), memory)
    return rows.mapInArrow(group, rows.schema).repartition("_text").mapInArrow(group, rows.schema)


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> list[Column]:
    return [
        normal_text(F.col(text_column)).alias("_text"),
        F.lit(1).cast("long").alias("_rows"),
        F.col(id_column).alias("_id"),
    ]


def duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", memory: int = 128 << 20
) -> DataFrame:
    """One row per document: doc_id, keep_id (smallest id among equal texts),
    group_size, kept and text_sha256 (of the text with white space runs as one space).

    Null texts equal empty ones. Null ids come last. Rows that repeat an id and a
    text count in group_size and share one verdict. An empty table gives no rows.
    `memory` bounds the records that a task holds at once, in bytes."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    keyed = docs.select(*_keyed(docs, id_column, text_column), F.lit(0).cast("long").alias("_tie"))
    groups = _distinct(keyed, memory).select(
        digest(F.col("_text")).alias("text_sha256"), F.col("_id").alias("keep_id"), F.col("_rows").alias("group_size")
    )
    members = docs.select(
        F.col(id_column).alias("doc_id"), digest(normal_text(F.col(text_column))).alias("text_sha256")
    )
    return members.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", memory: int = 128 << 20
) -> DataFrame:
    """The rows of `docs` with each text once: that of the smallest id, null ids
    last; of rows that repeat the id too, that with the smallest hash of all columns."""
    names = [f"_column{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    at = {name: names[i] for i, name in enumerate(docs.columns)}
    keyed = plain.select(
        *_keyed(plain, at[id_column], at[text_column]), F.xxhash64(*names).alias("_tie"), *names
    )
    return _distinct(keyed, memory).select(*names).toDF(*docs.columns)
