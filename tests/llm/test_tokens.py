"""BPE and packing against the tokenizers library, on texts made up for the test."""

import os
import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickstats.llm import bpe, packing
from tickstats.llm.vocabulary import PieceEncoder

ODD = ["a", "b", "  ", " ", "\n", "\t", "é", " ", "　", "'s", "<|endoftext|>", "1", "漢字", "🙂", "́", "...", ",", "aaaa", "Σ", "\x1c", "\x85", "the"]


def odd_texts(count):
    pick = random.Random(1)
    return ["", "x" * 5000] + ["".join(pick.choice(ODD) for _ in range(pick.randint(0, 30))) for _ in range(count)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(("name", "module"), [("byte_bpe_50k.json", bpe), ("word_bpe_49k.json", packing)])
def test_ids_equal_the_librarys(name, module):
    with open(path(name), encoding="utf-8") as file:
        encode = module._encoder(file.read())
    texts = odd_texts(3000)
    ids, starts = encode(pa.array(texts))
    wanted = Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [e.ids for e in wanted]


def test_pieces_are_remembered_whatever_they_hold():
    texts = ["a|b | c", "|", " | ", "\0" * 24, "\0", "", "x" * 24, "x" * 25, "1234567", "12345678", "123456789", "end |"]
    with open(path("word_bpe_49k.json"), encoding="utf-8") as file:
        encode = packing._encoder(file.read())
    wanted = Tokenizer.from_file(path("word_bpe_49k.json")).encode_batch(texts, add_special_tokens=False)
    for _ in range(2):
        ids, starts = encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [e.ids for e in wanted]


def test_most_pieces_of_a_large_vocabulary_are_encoded_once():
    encoded = []

    def encode(pieces):
        encoded.extend(pieces)
        return [[int(piece)] for piece in pieces]

    encoder, words = PieceEncoder(encode), pa.array([" ".join(map(str, range(i, i + 1000))) for i in range(0, 400_000, 1000)])
    for _ in range(2):
        assert encoder(words)[0].tolist() == list(range(400_000))
    assert len(encoded) < 600_000


def test_round_trip_with_nulls_and_repeats(spark):
    texts = [*odd_texts(50), None, "same", "same"]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    file = path("byte_bpe_50k.json")
    rows = bpe.decode_documents(bpe.encode_documents(docs, file), file).collect()
    assert sorted((row.doc_id or 0, row.text) for row in rows) == [(i, t or "") for i, t in enumerate(texts)]


def test_every_token_is_packed_once(spark):
    texts = [None, "", "one two", "one two", "long word " * 900, *["some words here " * n for n in range(1, 60)]]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, offset int").coalesce(1)
    rows = packing.pack_documents(docs, path("word_bpe_49k.json"), length=256, block_tokens=3000).collect()
    tokenizer, windows = Tokenizer.from_file(path("word_bpe_49k.json")), {}
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in pieces for x in struct.unpack(f"<{r.length}I", r.ids)]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in windows.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1]
        assert ends[-1] <= 256
    assert packing.pack_documents(docs.limit(0), path("word_bpe_49k.json")).count() == 0


def test_best_fit_takes_the_tightest_window():
    lengths = packing.np.array([6, 5, 4, 3, 2])
    windows, offsets, count = packing.best_fit(lengths, 10)
    assert count == 2
    assert windows.tolist() == [0, 1, 0, 1, 1]
    assert offsets.tolist() == [0, 0, 6, 5, 8]
