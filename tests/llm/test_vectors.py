"""Codebooks and hard negatives against brute force, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstats.llm.codebooks import compress_vectors, restored_vector
from tickstats.llm.negatives import angles, hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, code string, row int, bucket string"


def made_up_vectors(count, length=12, seed=1):
    pick = np.random.default_rng(seed)
    vectors = pick.normal(0, 0.3, (count, length)).astype("f4")
    vectors[count // 3 : count // 2] = vectors[0]  # one vector many times
    return [(int(i), v.tolist(), int(pick.integers(0, 4)) if i % 11 else None) for i, v in enumerate(vectors)]


BAD = [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] + [0.0] * 11, 2), (904, [1e30] * 12, 2), (905, [], 1)]


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 7, None) for row in rows], SCHEMA).repartition(5)


def whole(rows):
    return np.floor(np.array([row[1] for row in rows], "f4").astype(float) * 256).astype(int)


def lloyd(vectors, positions, entries, rounds):
    """Codebooks, codes and errors, one part at a time."""
    parts = vectors.reshape(len(vectors), positions, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()
    assign = lambda: ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        codes = assign().argmin(axis=2)
        for position in range(positions):
            for entry in range(books.shape[1]):
                members = parts[codes[:, position] == entry, position]
                if len(members):
                    books[position, entry] = members.sum(axis=0) // len(members)
    distances = assign()
    return books, distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)


@pytest.mark.parametrize(("count", "rounds"), [(700, 2), (300, 5), (5, 2), (1, 1)])
def test_codes_equal_those_of_one_table(spark, count, rounds):
    rows = made_up_vectors(count)
    codes, books = compress_vectors(table(spark, rows + BAD), positions=4, entries=16, rounds=rounds)
    expected_books, expected_codes, errors = lloyd(whole(rows), 4, 16, rounds)
    assert (books == expected_books).all()
    found = sorted(codes.collect())
    assert [r.vec_id for r in found] == list(range(count))
    assert [list(r.code) for r in found] == expected_codes.tolist()
    assert [r.error for r in found] == errors.tolist()
    assert [r.label for r in found] == [row[2] for row in rows]
    first = restored_vector(bytes(found[0].code), books) * 256
    assert ((first - whole(rows)[0]) ** 2).sum() == errors[0]


def test_codes_of_odd_tables(spark):
    codes, books = compress_vectors(table(spark, BAD))
    assert codes.count() == 0 and books.size == 0
    # A length that positions don't divide, another length, a repeated id and a null id.
    rows = [(1, [1.0, 2.0, 3.0], 1), (1, [1.0, 2.0, 3.0], 1), (2, [1.0], 1), (None, [3.0, 2.0, 1.0], None)]
    codes, books = compress_vectors(table(spark, rows), positions=2, entries=4, rounds=2)
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert books.shape == (2, 3, 2)


def brute_force(rows, anchors, positives=5, negatives=5):
    rows = [row for row in rows if row[2] is not None]
    vectors, found = whole(rows), []
    for a, (anchor, _, label) in enumerate(rows):
        if anchor % anchors:
            continue
        ranked = sorted((-int(vectors[a] @ v), row[0], row[2]) for v, row in zip(vectors, rows, strict=True) if row[0] != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score]
            found += [(anchor, positive, rank + 1, n, -score, -s) for rank, (s, n, _) in enumerate(near[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("lanes", [(65_536, 8_192), (7, 100)])
def test_negatives_equal_brute_force(spark, monkeypatch, lanes):
    from tickstats.llm import negatives

    monkeypatch.setattr(negatives, "ANCHORS", lanes[0])
    monkeypatch.setattr(negatives, "ROWS", lanes[1])
    rows = made_up_vectors(800, seed=3)
    rows += [rows[5], rows[10]]  # repeated rows count once
    expected = brute_force(rows[:800], 10)
    found = hard_negatives(table(spark, rows + BAD), F.col("vec_id") % 10 == 0)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_negatives_of_odd_tables(spark):
    assert hard_negatives(table(spark, BAD), F.lit(True)).count() == 0
    rows = [(0, [0.0] * 4, 1), (1, [0.0] * 4, 1), (2, [1.0] * 4, 2), (None, [1.0] * 4, 2), (3, [1.0], 2)]
    assert [tuple(r) for r in hard_negatives(table(spark, rows), F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 0, 0)]


def test_bounds_hold_every_score():
    pick = np.random.default_rng(5)
    for spread in (0.05, 1, 20):
        centre = pick.normal(0, 100, 6)
        rows = np.rint(centre + pick.normal(0, 100 * spread, (40, 6)))
        anchors = np.rint(np.concatenate((rows[:5], -rows[:5], pick.normal(0, 100, (20, 6)))))
        directions = pick.normal(0, 1, (4, 6))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        norms = lambda x: np.linalg.norm(x, axis=1)
        low, high = score_bounds(angles(anchors, directions), norms(anchors), angles(rows, directions), norms(rows))
        scores = anchors @ rows.T
        assert (scores.min(axis=1) >= low).all() and (scores.max(axis=1) <= high).all()
