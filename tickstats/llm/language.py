"""Tells the language of a text by its nearest centroid.

A text is a vector of hashed three-byte pieces of its lower-case letters, weighted by TF-IDF and scaled to
length 1. Each language has several centroids, found by clustering examples, as one language is written in several ways.
The language of the centroid with the largest cosine wins. A text further from it than almost all
examples of that centroid were is marked as not accepted: it is probably in none of the known languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.llm.columns import chunks, flat_bytes, mix, stored, with_id

#: Number of different pieces that are told apart.
GRAMS = 1 << 14
#: Bytes of one text that are counted at once.
PIECE = 1 << 18
UNKNOWN = "und"
#: A sample up to this size is sent to all tasks; a larger one, of very many languages, is shuffled.
BROADCAST_ROWS = 200_000

#: Signs, digits and white space all end words alike.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[*range(65), *range(91, 97), *range(123, 128)]] = 32


def gram_counts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, piece and count of every different piece in each row of `data`, in order."""
    letters = _PLAIN[data].astype(np.uint64)
    if len(letters) < 3:
        return (np.zeros(0, np.int64),) * 3
    grams = (mix(letters[:-2] << np.uint64(16) | letters[1:-1] << np.uint64(8) | letters[2:]) % np.uint64(GRAMS)).astype(np.int64)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = row[:-2] == row[2:]
    keys, counts = np.unique((row[:-2] * GRAMS + grams)[inside], return_counts=True)
    return keys // GRAMS, keys % GRAMS, counts


def text_grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """`gram_counts` of a whole column in parts, each with its number of rows. A long text is
    counted in overlapping pieces, so that memory stays bounded."""
    for chunk in chunks(texts, PIECE):
        data, starts = flat_bytes(chunk)
        if len(chunk) > 1 or len(data) <= PIECE:
            yield len(chunk), *gram_counts(data, starts)
            continue
        total = np.zeros(GRAMS, np.int64)
        for first in range(0, len(data) - 2, PIECE):
            part = data[first : first + PIECE + 2]
            _, grams, counts = gram_counts(part, np.array([0, len(part)]))
            total[grams] += counts
        grams = np.flatnonzero(total)
        yield 1, np.zeros(len(grams), np.int64), grams, total[grams]


@dataclass(frozen=True)
class LanguageModel:
    """`weights` is the inverse document frequency of each piece; each centroid has a
    language and the least cosine at which texts are accepted."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def cosines(self, texts: pa.Array) -> np.ndarray:
        """The cosine of each text with each centroid."""
        parts = [np.zeros((0, len(self.languages)))]
        for rows, row, gram, count in text_grams(texts):
            values = np.log1p(count) * self.weights[gram]
            sums = np.zeros((rows, len(self.languages)))
            if len(row):
                first = np.flatnonzero(np.diff(row, prepend=-1))
                sums[row[first]] = np.add.reduceat(values[:, None] * self.centroids[gram], first)
                sums[row[first]] /= np.maximum(np.sqrt(np.add.reduceat(values**2, first)), 1e-12)[:, None]
            parts.append(sums)
        return np.concatenate(parts)


def clustered(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids of length 1 for vectors of length 1, by k-means on cosines. It starts
    from the first vector and then each time the one furthest from those chosen."""
    chosen = vectors[:1]
    while len(chosen) < min(clusters, len(vectors)):
        chosen = np.concatenate((chosen, vectors[[(vectors @ chosen.T).max(axis=1).argmin()]]))
    for _ in range(rounds):
        member = (vectors @ chosen.T).argmax(axis=1)
        sums = np.stack([vectors[member == i].sum(axis=0) if (member == i).any() else old for i, old in enumerate(chosen)])
        chosen = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return chosen


def _lower(docs: DataFrame, text_column: str) -> Column:
    return F.lower(F.coalesce(F.col(text_column).cast("string"), F.lit("")))


def learn_languages(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    usable: Column | None = None,
    sample: int = 400,
    clusters: int = 4,
    rejected: float = 0.005,
) -> LanguageModel | None:
    """Fits centroids on at most `sample` texts of each language; document frequencies come from all texts with a language.

    `usable`, a condition on `docs`, keeps rows out of training altogether. The sample has the different texts with the
    smallest hashes, so a rerun picks the same. `rejected` is the share of a centroid's own examples that would not be
    accepted. Null texts and languages teach nothing. Returns None where no example is left."""
    usable = F.lit(True) if usable is None else usable
    known = docs.filter(usable).select(F.col(language_column).cast("string").alias("lang"), _lower(docs, text_column).alias("text"))
    known = known.filter(r"lang is not null and text rlike '\\p{L}'")

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, texts = np.zeros(GRAMS + 1, np.int64), 0
        for batch in batches:
            for rows, _, gram, _ in text_grams(batch.column("text")):
                documents[:-1] += np.bincount(gram, minlength=GRAMS)
                texts += rows
        documents[-1] = texts
        gram = np.flatnonzero(documents)
        yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(documents[gram])], ["gram", "documents"])

    counts = known.select("text").mapInArrow(seen, "gram long, documents long").groupBy("gram").agg(F.sum("documents")).toPandas()
    if not len(counts):
        return None
    documents = np.zeros(GRAMS + 1)
    documents[counts.iloc[:, 0]] = counts.iloc[:, 1]
    weights = np.log((1 + documents[-1]) / (1 + documents[:-1])) + 0.1

    known = known.withColumn("hash", F.xxhash64("text"))
    picked = known.select("lang", "hash").distinct()
    for group in (["lang", F.pmod("hash", F.lit(64))], ["lang"]):  # first in parts, so that no task gets a whole language
        picked = picked.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("hash"))).filter(F.col("place") <= sample)
    picked = stored(picked.drop("place"))
    if picked.count() <= BROADCAST_ROWS:
        picked = F.broadcast(picked)
    keyed = known.join(picked, ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for rows, row, gram, count in text_grams(batch.column("text")):
                first = np.searchsorted(row, np.arange(rows + 1))
                values = (np.log1p(count) * weights[gram]).astype("f4")
                runs = [(gram[a:b].astype("u2").tobytes(), values[a:b].tobytes()) for a, b in zip(first[:-1], first[1:], strict=True)]
                grams, sizes = zip(*runs, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(done, rows), pa.array(grams, pa.binary()), pa.array(sizes, pa.binary())], ["lang", "grams", "sizes"]
                )
                done += rows

    examples: dict[str, list] = {}
    for lang, grams, sizes in keyed.select("lang", "text").mapInArrow(vectors, "lang string, grams binary, sizes binary").collect():
        examples.setdefault(lang, []).append((bytes(grams), bytes(sizes)))
    centroids, languages, least = [], [], []
    for lang in sorted(examples):
        table = np.zeros((len(examples[lang]), GRAMS), np.float32)
        for line, (grams, sizes) in zip(table, sorted(examples[lang]), strict=True):
            line[np.frombuffer(grams, "u2")] = np.frombuffer(sizes, "f4")
        table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)
        found = clustered(table, clusters)
        cosines = table @ found.T
        for i, centroid in enumerate(found):
            own = cosines[cosines.argmax(axis=1) == i, i]
            if len(own):
                centroids.append(centroid)
                languages.append(lang)
                least.append(float(np.quantile(own, rejected)))
    return LanguageModel(weights, np.ascontiguousarray(np.array(centroids).T), languages, np.array(least))


def tell_languages(
    docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """doc_id, lang, score (the cosine with the nearest centroid, from 0 to 1) and accepted of every whole text.

    `lang` is the nearest language even where the text is not accepted. Texts that are null or have no letter, and all
    texts without a model, are `und` with score 0, not accepted. Of equally near centroids, the first in order of
    language wins. Repeated rows, null ids and empty tables pass through row by row."""
    text = _lower(docs, text_column)
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), text.rlike(r"\p{L}").alias("has_letter"))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None or not len(batch):
                names, score, accepted = [UNKNOWN] * len(batch), np.zeros(len(batch)), np.zeros(len(batch), bool)
            else:
                cosines = model.cosines(batch.column("text"))
                nearest, known = cosines.argmax(axis=1), batch.column("has_letter").to_numpy(zero_copy_only=False)
                score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0)
                accepted = known & (score >= model.least[nearest])
                names = np.where(known, np.array(model.languages, object)[nearest], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                ["doc_id", "lang", "score", "accepted"],
            )

    return rows.mapInArrow(tell, with_id(rows, "lang string", "score double", "accepted boolean"))
