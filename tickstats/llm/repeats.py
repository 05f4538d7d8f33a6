"""Removes passages that repeat anywhere in a table of texts, byte for byte.

A passage is any string of `length` bytes. Whether it starts elsewhere is read from a suffix array:
the previous and next smaller positions in suffix order give the longest earlier match of each
suffix, and a passage whose match spans it is a later copy. One array can't hold a large table, so texts are first cut into runs
of neighbouring passages with the same smallest piece hash. Equal passages have equal smallest
hashes, so only runs with one hash need a common array:

* a run that occurs several times as a whole is settled by counting;
* the distinct runs of one hash go to one task, which builds the array of a block of them;
* hashes shared by very many distinct runs are settled by counting single passages instead,
  so no hash can fill a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstats.llm.columns import Steps, chunks, flat_bytes, mix, stored, whole_groups

PIECE = 32
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_ODD = [np.uint64(x) for x in (mix(np.arange(300, 316, dtype=np.uint64)) | np.uint64(1)).tolist()]


def _doubled(data: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of all strings of 1, 2, 4, 8 ... bytes, by their start."""
    hashes, size = _BYTE[data], 1
    for odd in _ODD:
        yield hashes
        hashes = hashes[:-size] * odd + (hashes[size:] ^ (hashes[size:] >> np.uint64(29)))
        size *= 2


def passage_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start of `length` bytes in data, a hash of them; for each start of PIECE bytes, one of those."""
    total, done, pieces = np.zeros(len(data) - length + 1, np.uint64), 0, None
    for i, hashes in enumerate(_doubled(data)):
        if 1 << i == PIECE:
            pieces = mix(hashes)
        if length >> i & 1:
            total = total * _ODD[i] + mix(hashes[done : done + len(total)])
            done += 1 << i
        if length >> i <= 1 and pieces is not None:
            return mix(total), pieces
    raise ValueError("passages are too long")


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """`best` (np.minimum or np.maximum) of every `width` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def runs_of(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The runs of passages of all rows: row, begin (in its row), passages, hash (of
    the smallest piece), content (a hash of the whole run) and whether a passage may repeat inside."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    passages, pieces = passage_hashes(data, length)
    width = length - PIECE + 1
    smallest = sliding(pieces, width, np.minimum)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = row[: len(smallest)] == row[length - 1 :]
    # Two places of one smallest piece that a passage can hold both: the passages around may repeat.
    padded = np.concatenate((np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)))
    chosen = np.flatnonzero(sliding(padded, width, np.maximum) == pieces)
    again = np.flatnonzero((pieces[chosen[1:]] == pieces[chosen[:-1]]) & (np.diff(chosen) < width))
    marks = np.zeros(len(smallest) + 1, np.int64)
    np.add.at(marks, np.maximum(chosen[again + 1] - width + 1, 0), 1)
    np.add.at(marks, np.minimum(chosen[again] + 1, len(smallest)), -1)
    marked = np.cumsum(marks[:-1]) > 0

    new = np.ones(len(smallest), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (row[1 : len(smallest)] != row[: len(smallest) - 1]) | (inside[1:] != inside[:-1])
    begins = np.flatnonzero(new)
    sizes = np.diff(np.append(begins, len(smallest)))
    place = np.arange(len(smallest)) - np.repeat(begins, sizes)
    content = mix(np.add.reduceat(passages * (mix(place + 1) | np.uint64(1)), begins) + sizes.astype(np.uint64))
    # A run of more than `width` passages holds two such places, even if no single passage does.
    inner = np.logical_or.reduceat(marked, begins) | (sizes > width)
    own = inside[begins]
    at = begins[own]
    return row[at], at - starts[row[at]], sizes[own], smallest[at], content[own], inner[own]


def earlier_matches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of `starts` whether its `length` bytes of data begin earlier too, and whether later.

    Suffixes are ranked by their first 8 bytes. As many neighbouring ranks as fit 64 bits
    then rank a longer beginning, until it spans `length` bytes."""
    padded = np.concatenate((data, np.zeros(length + 8, np.uint8)))
    rank = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | padded[i : i + len(rank)]
    size = 8
    while size < length:
        order = np.argsort(rank)
        ranked = rank[order]
        dense = np.zeros(len(rank), np.uint64)
        dense[order[1:]] = np.cumsum(ranked[1:] != ranked[:-1])
        bits = max(1, int(dense[order[-1]]).bit_length())
        steps = [min(i * size, length - size) for i in range(min(64 // bits, -(-length // size)))]
        rank = dense[: len(dense) - steps[-1]]
        for step in steps[1:]:
            rank = rank << np.uint64(bits) | dense[step : step + len(rank)]
        size += steps[-1]
    rank = rank[starts]
    order = np.argsort(rank, kind="stable")
    # The longest earlier match of a suffix starts at the previous or next smaller position in suffix order. As
    # equal beginnings stand by position, the previous one is the direct neighbour wherever it spans `length` bytes,
    # and the next one never does.
    matched = rank[order[1:]] == rank[order[:-1]]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]] = matched
    later[order[:-1]] = matched
    return earlier, later


def _spans(repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each stretch of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], repeated.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


_OWNER = ("doc_id", "row")
_OCCURRENCE = ("doc_id", "row", "begin")


def _list_runs(rows: DataFrame, length: int) -> DataFrame:
    """One row per text with its runs as an array."""
    run = pa.struct([("begin", pa.int64()), ("passages", pa.int64()), ("hash", pa.int64()), ("content", pa.int64()), ("inner", pa.bool_())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in chunks(batch.column("text")):
                last = first + len(texts)
                row, begin, passages, key, content, inner = runs_of(*flat_bytes(texts), length)
                fields = [pa.array(x) for x in (begin, passages.astype(np.int64), key.view(np.int64), content.view(np.int64), inner)]
                offsets = np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32)
                runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(run)))
                owner = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([owner.column("doc_id"), owner.column("row"), runs], ["doc_id", "row", "runs"])
                first = last

    item = "array<struct<begin: long, passages: long, hash: long, content: long, inner: boolean>>"
    return rows.mapInArrow(cut, T.StructType([*rows.select(*_OWNER).schema, *T.StructType.fromDDL(f"runs {item}")]))


def _slices(rows: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of each run of `runs` (owner, begin, passages, hash, crowded)."""
    wanted = runs.groupBy(*_OWNER).agg(F.collect_list(F.struct("begin", "passages", "hash", "crowded")).alias("runs"))
    text = rows.select(*[F.col(name).alias(f"of_{name}") for name in _OWNER], "text")
    same = F.col("doc_id").eqNullSafe(F.col("of_doc_id")) & (F.col("row") == F.col("of_row"))
    found = text.join(wanted, same).select(*_OWNER, "text", F.explode("runs").alias("run")).select(*_OWNER, "text", "run.*")
    piece = F.substring(F.col("text").cast("binary"), F.col("begin").cast("int") + 1, (F.col("passages") + length - 1).cast("int"))
    return found.select(*_OWNER, "begin", "hash", "crowded", piece.alias("bytes"))


def _by_suffix_array(slices: DataFrame, length: int, keep_first: bool, block: int) -> DataFrame:
    """Spans of repeated passages in the slices of each hash."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table in whole_groups(batches, "hash"):
            held.append(table)
            size += table.column("bytes").nbytes
            if size > block:
                yield _matches(pa.concat_tables(held), length, keep_first)
                held, size = [], 0
        if held:
            yield _matches(pa.concat_tables(held), length, keep_first)

    rows = slices.select(*_OWNER, "begin", "hash", "bytes").repartition("hash")
    rows = rows.sortWithinPartitions("hash", "doc_id", "row", "begin")
    return rows.mapInArrow(search, T.StructType([*rows.select(*_OWNER, "begin").schema, T.StructField("end", T.LongType())]))


def _matches(slices: pa.Table, length: int, keep_first: bool) -> pa.RecordBatch:
    data, starts = flat_bytes(slices.column("bytes").combine_chunks())
    row = np.repeat(np.arange(slices.num_rows), np.diff(starts))
    whole = np.flatnonzero(np.arange(len(data)) + length <= starts[row + 1])
    earlier, later = earlier_matches(data, whole, length)
    repeated = np.zeros(len(data), bool)
    repeated[whole] = earlier if keep_first else earlier | later
    # A slice ends with starts of no whole passage, so no stretch runs over its end.
    begins, ends = _spans(repeated)
    at = row[begins]
    begin = slices.column("begin").to_numpy()[at] + begins - starts[at]
    owners = [slices.column(name).combine_chunks().take(pa.array(at)) for name in _OWNER]
    return pa.RecordBatch.from_arrays(
        [*owners, pa.array(begin), pa.array(begin + ends - begins + length - 1)], [*_OWNER, "begin", "end"]
    )


def _by_counting(slices: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of repeated passages among slices that share a hash with very many others."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = flat_bytes(batch.column("bytes"))
            if not len(data):
                continue
            row = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            whole = np.flatnonzero(np.arange(len(data)) + length <= starts[row + 1])
            passages = passage_hashes(data, length)[0][whole].view(np.int64)
            row = row[whole]
            owners = [batch.column(name).take(pa.array(row)) for name in _OWNER]
            begin = pa.array(batch.column("begin").to_numpy()[row] + whole - starts[row])
            piece = batch.column("hash").take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*owners, begin, piece, pa.array(passages)], [*_OWNER, "begin", *both])

    both = ["hash", "passage"]  # two hashes: one alone would meet by chance in a very large table
    rows = slices.select(*_OWNER, "begin", "hash", "bytes")
    passages = rows.mapInArrow(
        spell, T.StructType([*rows.select(*_OWNER, "begin", "hash").schema, T.StructField("passage", T.LongType())])
    )
    counts = passages.groupBy(*both).agg(F.count("*").alias("n"), F.min(F.struct(*_OCCURRENCE)).alias("first")).filter("n > 1")
    found = passages.join(counts, both).filter(_later(keep_first))
    return found.select(*_OWNER, "begin", (F.col("begin") + length).alias("end"))


def _later(keep_first: bool) -> Column:
    return ~F.struct(*_OCCURRENCE).eqNullSafe(F.col("first")) if keep_first else F.lit(True)


def repeated_spans(rows: DataFrame, length: int, keep_first: bool, block: int, crowded: int) -> DataFrame:
    """doc_id, row and `spans` (begins and ends in bytes, overlapping) of the texts that
    hold repeated passages. Needs columns doc_id, row and text."""
    steps = Steps(rows.sparkSession)
    listed = steps.store("listed", _list_runs(rows, length))
    runs = listed.select(*_OWNER, F.explode("runs").alias("run")).select(*_OWNER, "run.*")
    # Copies shrink to one row per task before the shuffle.
    first = F.min(F.struct(*_OCCURRENCE)).alias("first")
    distinct = runs.groupBy("hash", "content").agg(
        F.count("*").alias("n"), first, F.max("passages").alias("passages"), F.max("inner").alias("inner")
    )
    alike = distinct.groupBy("hash").agg(F.count("*").alias("runs"), F.max("inner").alias("any"), F.max("n").alias("most"))
    alike = alike.filter("runs > 1 OR any OR most > 1").select("hash", "runs", "any")
    distinct = steps.store("distinct", distinct.join(alike, "hash"))

    whole = runs.join(distinct.filter("n > 1").select("content", "hash", "first"), ["content", "hash"])
    whole = whole.filter(_later(keep_first)).select(*_OWNER, "begin", (F.col("begin") + F.col("passages") + length - 1).alias("end"))
    whole = steps.store("whole", whole)
    steps.drop("listed")
    partly = distinct.filter("runs > 1 OR any").select("first.*", "passages", "hash", (F.col("runs") > crowded).alias("crowded"))
    slices = steps.store("slices", _slices(rows, partly, length))
    steps.drop("distinct")
    spans = whole.union(_by_suffix_array(slices.filter("NOT crowded"), length, keep_first, block))
    spans = spans.union(_by_counting(slices.filter("crowded"), length, keep_first))
    spans = stored(spans.groupBy(*_OWNER).agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    steps.drop("slices", "whole")
    return spans


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 200,
    keep_first: bool = True,
    block: int = 1 << 20,
    crowded: int = 5_000,
) -> DataFrame:
    """`docs` with `kept` (the UTF-8 bytes of the text that stay), `n_bytes`, `n_removed` and
    `n_spans` (stretches removed) in place of the text column and of columns with these names.

    Removes every byte that a repeated string of `length` bytes covers, judged on the texts as they
    come. With `keep_first` the first occurrence stays: that of the smallest id (null is
    smallest), then the leftmost. Null texts are empty. Rows that repeat an id and a text are
    copies under `keep_first=False`; otherwise they count as one and keep the same bytes. An empty
    table stays empty. Suffix arrays span about `block` bytes; hashes with more than
    `crowded` distinct runs are counted instead. Needs a checkpoint folder."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    row = F.xxhash64(F.col(id_column), text)
    rows = docs.select(F.col(id_column).alias("doc_id"), row.alias("row"), text.alias("text"))
    spans = repeated_spans(rows, length, keep_first, block, crowded)
    spans = spans.select(F.col("doc_id").alias("_doc_id"), F.col("row").alias("_row"), F.col("spans").alias("_spans"))
    replaced = [text_column, "kept", "n_bytes", "n_removed", "n_spans"]
    others = [F.col(name) for name in docs.columns if name not in replaced]
    mine = docs.select(*others, F.col(id_column).alias("_id"), row.alias("_key"), text.cast("binary").alias("kept"))
    found = mine.join(spans, F.col("_id").eqNullSafe(F.col("_doc_id")) & (F.col("_key") == F.col("_row")), "left")
    found = found.drop("_id", "_key", "_doc_id", "_row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, counts = [], [], [], []
            for data, found in zip(batch.column("kept").to_pylist(), batch.column("_spans"), strict=True):
                parts, at, stretches, end = [], 0, 0, -1
                for begin, upto in sorted((s["begin"], s["end"]) for s in found.as_py() or []):
                    if begin > end:
                        parts.append(data[at:begin])
                        stretches += 1
                    end = max(end, upto)
                    at = end
                parts.append(data[at:])
                kept.append(b"".join(parts))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                counts.append(stretches)
            rest = batch.select([name for name in batch.schema.names if name not in ("kept", "_spans")])
            new = [pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, counts))]
            names = ["kept", "n_bytes", "n_removed", "n_spans"]
            yield pa.RecordBatch.from_arrays([*rest.columns, *new], [*rest.schema.names, *names])

    fields = T.StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")
    return found.mapInArrow(cut, T.StructType([*found.drop("kept", "_spans").schema, *fields]))


def drop_later_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """`docs` with every repeated passage only where it occurs first. A character that a
    removed passage cuts in two reads as U+FFFD. Other columns stay as they are, whatever their names; null texts become
    empty, and an empty table stays empty."""
    plain = docs.toDF(*[f"_column{i}" for i in range(len(docs.columns))])
    names = dict(zip(docs.columns, plain.columns, strict=True))
    cut = remove_repeats(plain, names[id_column], names[text_column], length)
    cut = cut.withColumn(names[text_column], F.make_valid_utf8(F.col("kept").cast("string")))
    return cut.select(*plain.columns).toDF(*docs.columns)
