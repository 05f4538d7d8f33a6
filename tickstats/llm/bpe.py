"""Byte-level BPE as a tokenization automaton.

A BPE vocabulary accepts exactly one token sequence for a word. The automaton
that accepts these sequences grows by one gadget per merge, in merge order: the
merge of a and b into c

* closes the way from a to b, which is now written c;
* lets c follow whatever a may follow at that moment;
* lets whatever may follow b at that moment follow c.

Its states are the tokens, by the last one read. The full table would have
the square of the vocabulary's size, so the gadgets are kept (`left`, `right`
and `born` of each token) and an arc is worked out from them when a word first
needs it; from then on it is read from the table.

Reading a word byte by byte, a second table names the tokens that end at each byte. Of these exactly one ends the accepted sequence of
each prefix, so encoding is a single pass without a search. Decoding emits the
bytes that label each arc."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tickstats.llm.columns import binary_rows, chunks, flat_bytes, gather, id_and_text, with_id
from tickstats.llm.vocabulary import PieceEncoder

#: The published split pattern of this family of vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: visible
    Latin-1 characters for themselves, the others from code point 256 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in set(visible)]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def token_labels(spec: dict) -> list[bytes]:
    """The bytes that each token of a vocabulary stands for, by id."""
    to_byte, vocabulary = printable_bytes(), spec["model"]["vocab"]
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    labels = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
    for token, i in vocabulary.items():
        labels[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
    for token, i in special.items():
        labels[i] = token.encode()
    return labels


class TokenAutomaton:
    """The automaton of one vocabulary, from the text of its tokenizers file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.labels = token_labels(spec)
        size = len(self.labels)
        self._born, self._left, self._right = [-1] * size, [-1] * size, [-1] * size
        self._merged: dict[tuple[int, int], int] = {}
        for order, pair in enumerate(spec["model"]["merges"]):
            first, second = pair if isinstance(pair, list) else pair.split(" ")
            a, b, c = vocabulary[first], vocabulary[second], vocabulary[first + second]
            self._merged[a, b] = order
            if self._born[c] < 0:
                self._born[c], self._left[c], self._right[c] = order, a, b
        reachable = [i for i in vocabulary.values() if self._born[i] >= 0 or len(self.labels[i]) == 1]
        # A table of transitions by byte: after each one, it names the tokens that end there, the longest first.
        self._endings = ahocorasick.Automaton()
        for i in reachable:
            self._endings.add_word(self.labels[i].decode("latin-1"), (len(self.labels[i]), i))
        self._endings.make_automaton()
        self._arcs: dict[int, bool] = {}
        self._split = regex.compile(WORDS)
        self._isolate = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def follows(self, a: int, b: int) -> bool:
        """Whether the automaton has an arc labelled b out of the state after a."""
        place = a << 32 | b
        arc = self._arcs.get(place)
        if arc is None:
            if len(self._arcs) > 300_000:
                self._arcs.clear()
            arc = self._arcs[place] = self._trace(a, b)
        return arc

    def _trace(self, a: int, b: int) -> bool:
        """Undoes the gadgets around the border of a and b, latest first. The
        arc is missing if a merge across the border came before the one undone
        last. Equal merges apply from the left."""
        born, merged = self._born, self._merged
        before = len(merged)
        while True:
            if merged.get((a, b), before) < before:
                return False
            if born[a] > born[b]:
                before, a = born[a], self._right[a]
            elif born[b] >= 0:
                before, b = born[b] + 1, self._left[b]
            else:
                return True

    def word(self, word: bytes) -> list[int]:
        """The ids of one word."""
        last = [-1] * (len(word) + 1)  # the token that ends each prefix
        arcs, follows = self._arcs, self.follows
        for end, (size, token) in self._endings.iter(word.decode("latin-1")):
            if last[end + 1] < 0:
                before = last[end + 1 - size]
                if before < 0 or arcs.get(before << 32 | token) or follows(before, token):
                    last[end + 1] = token
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= len(self.labels[last[end]])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """The ids of a text: special tokens by name, all else word by word."""
        parts = self._isolate.split(text) if self._isolate and "<" in text else [text]
        ids = []
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in self._split.findall(part):
                    ids += self.word(word.encode())
        return ids


@lru_cache(maxsize=2)
def _automaton(tokenizer_json: str) -> TokenAutomaton:
    return TokenAutomaton(tokenizer_json)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    encode = _automaton(tokenizer_json).encode
    return PieceEncoder(lambda pieces: list(map(encode, pieces)))


def _parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about two megabytes of a column, as what is made from a part takes many times its room."""
    for batch in batches:
        first = 0
        for part in chunks(batch.column(column), 1 << 21):
            yield batch.slice(first, len(part))
            first += len(part)


def _read(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def encode_documents(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """doc_id and ids (little-endian 32-bit) of each whole text.

    The file is a byte-level BPE file of the tokenizers library; it is read once
    here and travels with the tasks. Null and empty texts have no ids; repeated
    rows, null ids and empty tables pass through row by row."""
    tokenizer_json = _read(tokenizer_file)
    rows = id_and_text(docs, id_column, text_column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for part in _parts(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), binary_rows(*encoder(part.column("text")))], ["doc_id", "ids"])

    return rows.mapInArrow(encode, with_id(rows, "ids binary"))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """`encode_documents`'s rows with the text of their ids added. Bytes that are no valid
    UTF-8, as a cut inside a character leaves them, read as U+FFFD."""
    # Only the labels travel with the tasks: decoding needs no automaton.
    labels, label_starts = flat_bytes(pa.array(token_labels(json.loads(_read(tokenizer_file))), pa.binary()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "ids"):
            data, starts = flat_bytes(part.column("ids"))
            text, token_starts = gather(labels, label_starts, data.view(np.uint32))
            rows = binary_rows(text, token_starts[starts // 4])
            yield pa.RecordBatch.from_arrays([*part.columns, _as_text(rows)], [*part.schema.names, "text"])

    return encoded.mapInArrow(decode, with_id(encoded, "ids binary", "text string"))


def _as_text(rows: pa.Array) -> pa.Array:
    try:
        return rows.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([row.decode("utf-8", "replace") for row in rows.to_pylist()], pa.string())
