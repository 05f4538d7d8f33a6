"""A quality classifier learnt from good examples and unlabelled text only."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.llm.columns import chunks, flat_bytes, hashed_words, id_and_text, with_id

#: Byte classes whose shares describe a text's make-up.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!", b"?", b"|", b"#$%&*@^~=+_", b"<>{}[]\\/", b"\"'`;:-()")
_CLASS_OF = np.full(256, len(CLASSES), np.uint8)
for _number, _bytes in enumerate(CLASSES):
    _CLASS_OF[np.frombuffer(_bytes, np.uint8)] = _number


def describe(texts: pa.Array) -> np.ndarray:
    """A row of numbers per text: size, shares of byte classes, word length, and how
    much words and word pairs repeat. Empty texts are all zero."""
    parts = [_describe(part) for part in chunks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(CLASSES) + 6))


def _describe(texts: pa.Array) -> np.ndarray:
    data, starts = flat_bytes(texts)
    rows, width = len(texts), len(CLASSES) + 1
    sizes = np.diff(starts)
    row = np.repeat(np.arange(rows), sizes)
    shares = np.bincount(row * width + _CLASS_OF[data], minlength=rows * width).reshape(rows, width)
    hashes, word_starts = hashed_words(data, starts)
    words = np.diff(word_starts)
    of = np.repeat(np.arange(rows), words)
    same = np.zeros(rows)
    if len(hashes) > 1:
        near = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
        same = np.bincount(of[1:][near], minlength=rows)
    keys = np.unique(hashes ^ (of.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)), return_index=True)[1]
    distinct = np.bincount(of[keys], minlength=rows)
    some, many = np.maximum(sizes, 1), np.maximum(words, 1)
    solid = sizes - shares[:, [CLASSES.index(b" "), CLASSES.index(b"\n")]].sum(axis=1)
    return np.column_stack(
        (np.log1p(sizes), shares / some[:, None], solid / many, same / many, distinct / many, np.log1p(words))
    )


@dataclass(frozen=True)
class QualityModel:
    """Bin edges per feature, and a weight per bin; the last weight is the bias."""

    edges: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, higher for better text."""
        return 1 / (1 + np.exp(-np.clip(one_hot(features, self.edges) @ self.weights, -30, 30)))


def one_hot(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Each feature as the bin of `edges` (one row per feature) that it falls in, and a constant."""
    bins = edges.shape[1] + 1
    out = np.zeros((len(features), features.shape[1] * bins + 1))
    out[:, -1] = 1
    for i, column in enumerate(features.T):
        out[np.arange(len(features)), i * bins + np.searchsorted(edges[i], column, side="right")] = 1
    return out


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, bins: int = 12, steps: int = 800, ridge: float = 1e-4
) -> QualityModel:
    """Minimises the non-negative unbiased risk with the logistic loss.

    `prior` is the share of good text in `unlabelled`. The risk of calling bad
    text good is what unlabelled text gives less `prior` times what good text gives. It
    can't be below zero; where it is, the step undoes it instead of fitting on."""
    both = np.concatenate((positives, unlabelled))
    edges = np.quantile(both, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    good, mixed = one_hot(positives, edges), one_hot(unlabelled, edges)
    weights, mean, square = np.zeros(good.shape[1]), 0.0, 0.0
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        at_good, at_mixed = good @ weights, mixed @ weights
        as_bad = np.logaddexp(0, at_mixed).mean() - prior * np.logaddexp(0, at_good).mean()
        bad_slope = mixed.T @ sigmoid(at_mixed) / len(mixed) - prior * (good.T @ sigmoid(at_good)) / len(good)
        good_slope = -prior * (good.T @ sigmoid(-at_good)) / len(good)
        slope = (good_slope + bad_slope if as_bad >= 0 else -bad_slope) + ridge * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    low, high, at_mixed = -20.0, 20.0, mixed @ weights
    for _ in range(40):  # unlabelled text scores `prior` on average
        shift = (low + high) / 2
        low, high = (shift, high) if sigmoid(at_mixed + shift).mean() < prior else (low, shift)
    weights[-1] += shift
    return QualityModel(edges, weights)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    usable: Column | None = None,
    sample: int = 12_000,
) -> QualityModel | None:
    """Fits on at most `sample` documents labelled good and as many without a label.

    `usable`, a condition on the id column, keeps documents out of training altogether.
    Bad labels only count in the share of good text. The samples are the ids with
    the smallest hashes, so a rerun picks the same. Returns None where no good label exists."""
    usable = F.lit(True) if usable is None else usable
    known = labels.filter(usable).select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).dropna()
    counts = known.agg(F.count("*"), F.sum(F.when(F.col("label") == 1, 1).otherwise(0))).first()
    if not counts[1]:
        return None
    pick = lambda ids: ids.distinct().orderBy(F.xxhash64("id"), "id").limit(sample)
    good = pick(known.filter("label = 1").select("id"))
    ids = docs.filter(usable).select(F.col(id_column).alias("id")).dropna()
    other = pick(ids.join(labels.select(F.col(id_column).alias("id")), "id", "left_anti"))
    # At most twice `sample` ids, so a broadcast holds them at any size of docs.
    picked = good.withColumn("good", F.lit(True)).union(other.withColumn("good", F.lit(False)))
    rows = id_and_text(docs, id_column, text_column).join(F.broadcast(picked), F.col("doc_id") == F.col("id"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(describe(batch.column("text")).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("good"), values], ["good", "features"])

    table = rows.select("good", "text").mapInArrow(features, "good boolean, features array<double>").toArrow()
    matrix = np.array(table["features"].to_pylist()).reshape(len(table), -1)
    is_good = table["good"].to_numpy().astype(bool)
    order = np.lexsort(matrix.T)
    matrix, is_good = matrix[order], is_good[order]
    if is_good.all() or not is_good.any():
        return None
    return fit_positive_unlabelled(matrix[is_good], matrix[~is_good], min(counts[1] / counts[0], 0.98))


def _scores(texts: pa.Array, model: QualityModel | None) -> np.ndarray:
    return model.score(describe(texts)) if model else np.ones(len(texts))


def score_quality(
    docs: DataFrame, model: QualityModel | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """doc_id and score of every whole text. Null texts score as empty ones; equal
    texts score alike; without a model every text scores 1."""
    rows = id_and_text(docs, id_column, text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(batch.column("text"), model))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return rows.mapInArrow(score, with_id(rows, "score double"))


def keep_good(docs: DataFrame, model: QualityModel | None, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of `docs`, unchanged, whose text scores `least` or more. Null texts count as empty, and an
    empty table stays empty."""
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(place), "")
            yield batch.filter(pa.array(_scores(texts, model) >= least))

    return docs.mapInArrow(keep, docs.schema)
