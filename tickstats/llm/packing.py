"""Packs tokenized documents into training windows of equal length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickstats.llm.columns import binary_rows, id_and_text, with_id
from tickstats.llm.vocabulary import PieceEncoder


class OpenWindows:
    """Partly filled windows, found by their remaining capacity.

    A segment tree over the capacities 0 to `length` tells in each node
    whether any window below it is open, so the tightest window that still
    holds a piece is found in logarithmic time."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._open = bytearray(2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, window: int, capacity: int) -> None:
        self._windows[capacity].append(window)
        node = capacity + self._leaves
        while node and not self._open[node]:
            self._open[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns the window (and its capacity) that fits `need`
        tokens with the least to spare; None if none does."""
        node, tree = need + self._leaves, self._open
        while not tree[node]:
            while node & 1:  # nothing to the right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not tree[2 * node])
        capacity = node - self._leaves
        window = self._windows[capacity].pop()
        if not self._windows[capacity]:
            tree[node] = 0
            while node > 1 and not tree[node ^ 1]:
                node >>= 1
                tree[node] = 0
        return window, capacity


def best_fit(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: the window and the offset in it for each piece of
    at most `length` tokens, and the number of windows. Of equally long pieces
    the earlier goes first."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, count = OpenWindows(length), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        window, capacity = opened.take(need) or (count, length)
        count += window == count
        windows[piece], offsets[piece] = window, length - capacity
        if capacity > need:
            opened.add(window, capacity - need)
    return windows, offsets, count


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    blank, border = encode([" ", "|"])
    if blank or len(border) != 1:
        return PieceEncoder(encode)

    def encode_joined(pieces: list[str]) -> list[list[int]]:
        """The same ids for half the time: every text that the tokenizer takes has a cost of its own, so pieces go in
        groups, with a border between them. A group with borders inside its pieces is encoded piece by piece."""
        groups = [pieces[first : first + 64] for first in range(0, len(pieces), 64)]
        found = []
        for group, ids in zip(groups, encode([" | ".join(group) for group in groups]), strict=True):
            ends = [i for i, token in enumerate(ids) if token == border[0]]
            if len(ends) == len(group) - 1:
                found += [ids[a + 1 : b] for a, b in zip([-1, *ends], [*ends, len(ids)], strict=True)]
            else:
                found += encode(group)
        return found

    return PieceEncoder(encode_joined)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 1,
    length: int = 2048,
    block_tokens: int = 4_000_000,
) -> DataFrame:
    """One row per piece of a document in a window of `length` tokens.

    A document is its token ids followed by `end_id`. Documents longer than a
    window are cut into full windows and a rest; rests are packed best fit
    first, longest first. Each task packs the documents it reads in blocks of
    about `block_tokens` tokens, so nothing is shuffled and memory is bounded;
    only the last few windows of a block stay partly filled.

    Returns doc_id, start and length (of the piece in its document), ids
    (little-endian 32-bit), doc_tokens, sequence_id, offset (in the window).
    Empty and null texts are a single `end_id`. Repeated rows are packed as
    often as they come; null ids stay null. No input rows give no windows.
    The file is of the tokenizers library, with white space as a word border."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = id_and_text(docs, id_column, text_column)
    schema = with_id(
        rows, "start long", "length long", "ids binary", "doc_tokens long", "sequence_id long", "offset long"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_json)
        first = TaskContext.get().partitionId() << 33
        block, tokens = [], 0
        for batch in batches:
            ids, starts = encode(batch.column("text"))
            block.append((batch.column("doc_id"), np.insert(ids, starts[1:], end_id), np.diff(starts) + 1))
            tokens += len(block[-1][1])
            if tokens >= block_tokens:
                out, used = _packed(block, length, first)
                yield out
                first, block, tokens = first + used, [], 0
        if block:
            yield _packed(block, length, first)[0]

    return rows.mapInArrow(pack, schema)


def _packed(block: list[tuple[pa.Array, np.ndarray, np.ndarray]], length: int, first: int) -> tuple[pa.RecordBatch, int]:
    doc_ids = pa.concat_arrays([ids for ids, _, _ in block])
    tokens = np.concatenate([tokens for _, tokens, _ in block])
    sizes = np.concatenate([sizes for _, _, sizes in block])
    pieces = -(-sizes // length)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
    size = np.minimum(sizes[doc] - start, length)
    window, offset, used = best_fit(size, length)
    columns = [
        doc_ids.take(pa.array(doc)),
        pa.array(start),
        pa.array(size),
        binary_rows(tokens, np.concatenate(([0], np.cumsum(size)))),
        pa.array(sizes[doc]),
        pa.array(first + window),
        pa.array(offset),
    ]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(columns, names), used
