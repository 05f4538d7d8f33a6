"""Token ids of whole text columns. Text is cut at blanks where no token can
span the cut, so each distinct piece of a batch is encoded once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from tickstats.llm.columns import chunks, flat_bytes, gather, mix

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(","), ord(".")]] = True
#: Bytes that begin no white space: a blank before one of them always starts a new word.
_SOLID = np.ones(256, bool)
_SOLID[[*range(33), 127, 0xC2, 0xE1, 0xE2, 0xE3]] = False


#: Longer pieces, and pieces of more ids, are rare: they are encoded whenever they come.
_MOST_BYTES, _MOST_IDS = 24, 8
_NOT_KEPT = 255


class PieceEncoder:
    """Encodes text columns piece by piece.

    `encode` turns a list of distinct pieces into as many lists of ids. The ids of pieces
    met lately are kept between batches, in tables of `places` rows of about 60 bytes. A
    piece's hash gives its row, which it takes over from the piece that was there."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], places: int = 1 << 20):
        self._encode = encode
        self._texts = np.zeros((places, _MOST_BYTES // 8), np.uint64)
        self._kept = np.zeros((places, _MOST_IDS), np.uint32)
        self._counts = np.full(places, _NOT_KEPT, np.uint8)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids (uint32) of all rows, and where each row's ids start, with the end."""
        parts = [self._part(part) for part in chunks(column, 1 << 21)]
        ends = np.cumsum([0, *[len(ids) for ids, _ in parts]])
        starts = [starts[:-1] + end for (_, starts), end in zip(parts, ends, strict=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *[ids for ids, _ in parts]])
        return ids, np.concatenate([*starts, ends[-1:]]).astype(np.int64)

    def _part(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, starts = flat_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 32) & _SOLID[data[1:]]
        cut[1:] |= _LETTER[data[:-1]] & _STOP[data[1:]]
        cut[starts[:-1][np.diff(starts) > 0]] = True
        begins = np.flatnonzero(cut)
        offsets = np.append(begins, len(data))
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        ids, id_starts = self._ids(pieces.dictionary)
        ids, piece_starts = gather(ids, id_starts, pieces.indices.to_numpy())
        return ids, piece_starts[np.searchsorted(begins, starts)]

    def _ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, starts = flat_bytes(pieces)
        sizes = np.diff(starts)
        short = sizes <= _MOST_BYTES
        texts = np.full((len(sizes), _MOST_BYTES), 255, np.uint8)  # a byte that no text has
        texts[_first(np.where(short, sizes, 0), _MOST_BYTES)] = data[np.repeat(short, sizes)]
        texts = texts.view(np.uint64)
        rows = np.zeros(len(sizes), np.uint64)
        for part in texts.T:
            rows = mix(rows ^ part)
        rows = (rows % np.uint64(len(self._counts))).astype(np.int64)
        known = short & (self._counts[rows] != _NOT_KEPT) & (self._texts[rows] == texts).all(axis=1)

        found = self._encode(pieces.filter(pa.array(~known)).to_pylist())
        counts = self._counts[rows].astype(np.int64)
        counts[~known] = np.fromiter(map(len, found), np.int64, len(found))
        old = np.repeat(known, counts)
        ids = np.zeros(len(old), np.uint32)
        ids[old] = self._kept[rows[known]][_first(counts[known], _MOST_IDS)]
        ids[~old] = np.fromiter(chain.from_iterable(found), np.uint32, len(old) - np.count_nonzero(old))

        fit = ~known & short & (counts <= _MOST_IDS)
        kept = np.zeros((np.count_nonzero(fit), _MOST_IDS), np.uint32)
        kept[_first(counts[fit], _MOST_IDS)] = ids[np.repeat(fit, counts)]
        row, piece = np.unique(rows[fit], return_index=True)
        self._texts[row], self._kept[row], self._counts[row] = texts[fit][piece], kept[piece], counts[fit][piece]
        return ids, np.concatenate(([0], np.cumsum(counts)))


def _first(counts: np.ndarray, width: int) -> np.ndarray:
    """A mask of `width` columns that holds in the first counts[i] of row i."""
    return np.arange(width) < counts[:, None]
