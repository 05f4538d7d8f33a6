"""Compresses vectors to short codes: each part of a vector becomes the number of its
nearest codebook entry.

Codebooks come from Lloyd's rounds over resident members. The parts of all vectors are
dealt once, by position, entry and salt, to the tasks that own them. In each round the owners
add up their members, which gives the new entries, and compare each member with these. A member
stays where it is unless another entry is nearer now; only such members move, in the next
shuffle. The salt spreads an entry that many vectors share over several owners."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.columns import binary_rows, stored, whole_groups
from tickstats.llm.vectors import SCALE, integer_vectors, matrix

#: Rows whose parts are put together at once; a group of them has a number in `bucket`.
BUCKET = 8192
MEMBERS = "position int, entry int, salt int, moved boolean, bucket long, places binary, parts binary"
OWNER = ["position", "entry", "salt"]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry, the first of equals, and the squared distance."""
    distances = (parts**2).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(parts)), found]


def _members(position: int, entries: np.ndarray, salt: int, moved: np.ndarray, bucket: int, places: np.ndarray, parts: np.ndarray) -> Iterator[tuple]:
    """One record for all members of each entry."""
    order = np.argsort(entries, kind="stable")
    for chosen in np.split(order, np.flatnonzero(np.diff(entries[order])) + 1):
        if len(chosen):
            yield (
                position, int(entries[chosen[0]]), salt, bool(moved[chosen[0]]), bucket,
                places[chosen].astype("<i4").tobytes(), parts[chosen].astype("<i4").tobytes(),
            )


def _batch(records: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*records, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


_NAMES = [field.split()[0] for field in MEMBERS.split(", ")]
_TYPES = [pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.binary(), pa.binary()]


def _read(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The records of a batch with places and parts as arrays."""
    for position, entry, salt, _, bucket, places, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        places = np.frombuffer(places, "<i4")
        yield position, entry, salt, bucket, places, np.frombuffer(parts, "<i4").reshape(len(places), -1).astype(np.int64)


def _deal(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """The parts of all vectors with their nearest entries, as records of members."""
    positions, _, width = books.shape

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row").to_numpy()
            for bucket in np.unique(row // BUCKET):
                inside = np.flatnonzero(row // BUCKET == bucket)
                vectors = matrix(batch.column("vector").take(pa.array(inside)))
                vectors = np.pad(vectors, ((0, 0), (0, positions * width - vectors.shape[1])))
                records = []
                for position in range(positions):
                    parts = vectors[:, position * width : (position + 1) * width]
                    entries, _ = nearest(parts, books[position])
                    still = np.zeros(len(parts), bool)
                    # A hot entry's members come from many buckets, so the bucket spreads them.
                    records += _members(position, entries, int(bucket) % 1024, still, int(bucket), row[inside] % BUCKET, parts)
                yield _batch(records, _NAMES, _TYPES)

    return rows.mapInArrow(deal, MEMBERS).repartition(*OWNER)


def _moved(members: DataFrame, books: np.ndarray) -> DataFrame:
    """All members after a change of the entries: those with a new nearest entry change owner."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for position, entry, salt, bucket, places, parts in _read(batch):
                entries, _ = nearest(parts, books[position])
                records += _members(position, entries, salt, entries != entry, bucket, places, parts)
            if records:
                yield _batch(records, _NAMES, _TYPES)

    judged = stored(members.mapInArrow(compare, MEMBERS))
    return judged.filter("not moved").union(judged.filter("moved").repartition(*OWNER))


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its members, rounded down; one without members stays."""
    shape = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(shape[:2], np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            for position, entry, _, _, places, parts in _read(batch):
                counts[position, entry] += len(places)
                sums[position, entry] += parts.sum(axis=0)
        position, entry = np.nonzero(counts)
        columns = [pa.array(position, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[position, entry])]
        totals = pa.array(list(sums[position, entry]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*columns, totals], ["position", "entry", "members", "total"])

    added = members.mapInArrow(add, "position int, entry int, members long, total array<long>")
    totals = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(shape[2])])
    books = books.copy()
    for position, entry, count, total in added.groupBy("position", "entry").agg(F.sum("members"), totals).collect():
        books[position, entry] = np.array(total) // count
    return books


def _codes(members: DataFrame, books: np.ndarray) -> DataFrame:
    """row, code (a byte per part, two from 257 entries on) and error of every vector."""
    positions, entries, _ = books.shape
    code_type = np.dtype("u1" if entries <= 256 else "<u2")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for position, _, _, bucket, places, parts in _read(batch):
                found, errors = nearest(parts, books[position])
                records.append((bucket, position, places.tobytes(), found.astype("<i4").tobytes(), errors.tobytes()))
            if records:
                yield _batch(records, ["bucket", "position", "places", "found", "errors"], [pa.int64(), pa.int32(), *[pa.binary()] * 3])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "bucket"):
            bucket_of = group.column("bucket").to_numpy()
            for bucket in np.unique(bucket_of):
                codes, error = np.zeros((BUCKET, positions), code_type), np.zeros(BUCKET, np.int64)
                used = np.zeros(BUCKET, bool)
                for _, position, places, found, errors in zip(*(c.to_pylist() for c in group.filter(pa.array(bucket_of == bucket)).columns), strict=True):
                    places = np.frombuffer(places, "<i4")
                    codes[places, position] = np.frombuffer(found, "<i4")
                    error[places] += np.frombuffer(errors, np.int64)
                    used[places] = True
                place = np.flatnonzero(used)
                code = binary_rows(codes[place].reshape(-1), np.arange(len(place) + 1) * positions)
                yield pa.RecordBatch.from_arrays([pa.array(bucket * BUCKET + place), code, pa.array(error[place])], ["row", "code", "error"])

    found = members.mapInArrow(judge, "bucket long, position int, places binary, found binary, errors binary")
    return found.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(join, "row long, code binary, error long")


def compress_vectors(
    rows: DataFrame,
    positions: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, code and error (squared distance) of every vector, and the
    codebooks: whole numbers by position, entry and place in the part.

    Components count as floor(256 * x). Codebooks start as the parts of the vectors with
    the smallest ids, null ids last; of equal ids, the smaller vector first. With fewer vectors than `entries`
    there are fewer entries. Rows that repeat an id are vectors of their own.

    `integer_vectors` says which vectors are left out; so are vectors that differ in length from the
    first. A length that is no multiple of `positions` is filled up with zeros. A table without vectors
    gives no rows and empty codebooks."""
    rows = stored(integer_vectors(rows, vector_column, vec_id=id_column, label=label_column))
    order = [F.col("vec_id").asc_nulls_last(), F.col("vector")]
    first = rows.orderBy(*order).select(F.octet_length("vector")).first()
    length = first[0] // 4 if first else 0
    rows = rows.filter(F.octet_length("vector") == 4 * length)
    width = -(-length // positions)
    seeds = [np.frombuffer(row.vector, "<i4") for row in rows.orderBy(*order).select("vector").limit(entries).collect()]
    books = np.zeros((positions, len(seeds), width), np.int64)
    if not seeds:
        codes = rows.select("vec_id", "label", F.col("vector").alias("code"), F.lit(0).cast("long").alias("error"))
        return codes, books
    padded = np.pad(np.array(seeds, np.int64), ((0, 0), (0, positions * width - length)))
    books = padded.reshape(len(seeds), positions, width).transpose(1, 0, 2)
    members = stored(_deal(rows, books))
    for number in range(rounds):
        members = _moved(members, books) if number else members
        books = _updated(members, books)
    codes = _codes(members, books).join(rows.select("row", "vec_id", "label"), "row")
    return codes.select("vec_id", "label", "code", "error"), books


def restored_vector(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for, scaled back; zeros that filled it up stay."""
    found = np.frombuffer(code, "u1" if books.shape[1] <= 256 else "<u2")
    return books[np.arange(len(found)), found].reshape(-1) / SCALE
