"""Hard negatives for contrastive training: for an anchor and one of its positives, the rows of
other labels that score just below the positive.

A score is the inner product of two vectors of whole numbers. Most pairs never get one: each row stores
its angles to a few reference directions. If a row stands at angle r to a direction and
the anchor at angle a, their own angle lies between |a - r| and a + r. Its cosine times both norms
bounds the score. Rows are sorted by their nearest direction and the angle to it, so that neighbours form
windows with narrow angles, and only windows whose bounds reach into the wanted scores are scored."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.llm.columns import binary_rows, stored
from tickstats.llm.vectors import integer_vectors, matrix

#: Rows that are bounded together.
WINDOW = 512
#: Anchors that a task holds at once, and rows that it compares with them at least.
ANCHORS, ROWS = 65_536, 8_192
#: Angles are widened by this much, far more than rounding can move them.
SLACK = 1e-4
ANY = 1 << 62


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle between each vector and each reference direction (a unit vector). A zero vector stands at a right angle."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ references.T / np.where(norms == 0, 1, norms), -1, 1))


def score_bounds(
    anchor_angles: np.ndarray, anchor_norms: np.ndarray, row_angles: np.ndarray, row_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest score that each anchor can have with any of the rows."""
    low, high = row_angles.min(axis=0), row_angles.max(axis=0)
    least = np.maximum(low - anchor_angles, anchor_angles - high).max(axis=1) - SLACK
    # The sum of two angles turns back at a half turn.
    both = np.where(anchor_angles + high <= np.pi, anchor_angles + high, np.where(anchor_angles + low >= np.pi, 2 * np.pi - anchor_angles - low, np.pi))
    most = both.min(axis=1) + SLACK
    top, bottom = np.cos(np.clip(least, 0, np.pi)), np.cos(np.clip(most, 0, np.pi))
    top = top * np.where(top > 0, row_norms.max(), row_norms.min())
    bottom = bottom * np.where(bottom > 0, row_norms.min(), row_norms.max())
    slack = 1 + anchor_norms * row_norms.max() * 1e-9
    return np.floor(bottom * anchor_norms - slack), np.ceil(top * anchor_norms + slack)


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while all sums stay below 2**53, which is faster."""
    if np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(rows, axis=1).max() < 1 << 52:
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    return anchors @ rows.T


def _angles_of(rows: pa.Table) -> np.ndarray:
    """The stored angles of some rows, a line each."""
    return np.frombuffer(b"".join(rows.column("angles").to_pylist()), "<f4").reshape(len(rows), -1).astype(float)


class _Search:
    """The best rows so far for the requests of some anchors. A request asks an anchor for the `count` best rows
    with the same (or another) label whose scores lie between two limits."""

    def __init__(self, anchors: pa.Table, count: int, same_label: bool):
        self.ids, self.labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        self.vectors = matrix(anchors.column("vector").combine_chunks())
        self.angles = _angles_of(anchors)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        lows, highs = anchors.column("lows").combine_chunks(), anchors.column("highs").combine_chunks()
        self.low, self.high = lows.flatten().to_numpy(), highs.flatten().to_numpy()
        self.starts = lows.offsets.to_numpy() - lows.offsets[0].as_py()
        self.anchor = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        self.count, self.same_label = count, same_label
        self.least = self.low.copy()  # the score that a further row needs
        self.found = [np.zeros(0, np.int64)] * 3  # request, score, id

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, row_angles: np.ndarray) -> None:
        """Compares a window of rows with every anchor that it may matter to."""
        bottom, top = score_bounds(self.angles, self.norms, row_angles, np.linalg.norm(vectors, axis=1))
        open_requests = (top[self.anchor] >= self.least) & (bottom[self.anchor] <= self.high) & (self.least <= self.high)
        wanted = np.unique(self.anchor[open_requests])
        for some in np.split(wanted, range(2048, len(wanted), 2048)):
            if not len(some):
                continue
            table = scores(self.vectors[some], vectors)
            fits = (self.labels[some, None] == labels) == self.same_label
            fits &= self.ids[some, None] != ids
            requests = np.flatnonzero(open_requests & np.isin(self.anchor, some))
            at = np.searchsorted(some, self.anchor[requests])
            good = fits[at] & (table[at] >= self.least[requests, None]) & (table[at] <= self.high[requests, None])
            request, row = np.nonzero(good)
            self._keep(requests[request], table[at[request], row], ids[row])

    def _keep(self, *new: np.ndarray) -> None:
        request, score, row = (np.concatenate(pair) for pair in zip(self.found, new, strict=True))
        order = np.lexsort((row, -score, request))
        request = request[order]
        rank = np.arange(len(request)) - np.searchsorted(request, request)
        best = rank < self.count
        self.found = [request[best], score[order][best], row[order][best]]
        last = rank == self.count - 1
        self.least[request[last]] = score[order][last]

    def results(self) -> pa.RecordBatch:
        request, score, row = self.found
        anchor = self.anchor[request]
        columns = [self.ids[anchor], request - self.starts[anchor], row, score]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "request", "id", "score"])


def _best(rows: DataFrame, anchors: DataFrame, lanes: tuple[int, int], count: int, same_label: bool) -> DataFrame:
    """anchor_id, request (its place in the anchor's limits), rank, id and score of the `count` best rows of every request.

    Rows and anchors are dealt into lanes of bounded size, and each pair of lanes meets in one place:
    first the anchors, then the rows by their nearest direction and the angle to it."""
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    lane = lambda number: F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")
    none = F.array().cast("array<long>")
    dealt = anchors.select(
        every(lanes[0]).alias("row_lane"), lane(lanes[1]).alias("anchor_lane"), F.lit(-1).alias("cell"), F.lit(0.0).alias("angle"),
        "id", "label", "vector", "angles", "lows", "highs",
    )
    dealt = dealt.union(
        rows.select(lane(lanes[0]), every(lanes[1]), "cell", "angle", "id", "label", "vector", "angles", none, none)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane_of, anchors, state, waiting = None, [], None, []

        def compare(least: int) -> None:
            """Compares the rows that wait in full windows; with `least` 1, also what is left then."""
            nonlocal waiting
            if sum(map(len, waiting)) < least:
                return
            table = pa.Table.from_batches(waiting).combine_chunks()
            ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
            vectors, stored_angles = matrix(table.column("vector").combine_chunks()), _angles_of(table)
            end = len(ids) if least == 1 else len(ids) // WINDOW * WINDOW
            for first in range(0, end, WINDOW):
                part = slice(first, min(first + WINDOW, end))
                state.add(ids[part], labels[part], vectors[part], stored_angles[part])
            waiting = table.slice(end).to_batches()

        for batch in batches:
            lanes = batch.column("row_lane").to_numpy().astype(np.int64) << 32 | batch.column("anchor_lane").to_numpy()
            cells = batch.column("cell").to_numpy()
            changes = np.flatnonzero((np.diff(lanes) != 0) | ((cells[:-1] < 0) != (cells[1:] < 0))) + 1
            for first, last in zip([0, *changes], [*changes, len(lanes)], strict=True):
                if first == last:
                    continue
                if lanes[first] != lane_of:
                    if state:
                        compare(1)
                        yield state.results()
                    lane_of, anchors, state = lanes[first], [], None
                part = batch.slice(first, last - first)
                if cells[first] < 0:
                    anchors.append(part)
                elif anchors:
                    state = state or _Search(pa.Table.from_batches(anchors), count, same_label)
                    waiting.append(part)
                    compare(WINDOW)
        if state:
            compare(1)
            yield state.results()

    order = ["row_lane", "anchor_lane", "cell", "angle"]
    found = dealt.repartition("row_lane", "anchor_lane").sortWithinPartitions(*order)
    found = found.mapInArrow(search, "anchor_id long, request long, id long, score long")
    best = Window.partitionBy("anchor_id", "request").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)


def _with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Adds `angles` to the reference directions (32-bit numbers), `cell`, the nearest direction, and `angle`, that to it."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = angles(matrix(batch.column("vector")), references)
                packed = binary_rows(found.astype("<f4").reshape(-1), np.arange(len(found) + 1) * found.shape[1])
                columns = [packed, pa.array(found.argmin(axis=1), pa.int32()), pa.array(found.min(axis=1))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "angles", "cell", "angle"])

    fields = "id long, label long, vector binary, is_anchor boolean, angles binary, cell int, angle double"
    return rows.mapInArrow(measure, fields)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    directions: int = 16,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    A score is the inner product of vectors whose components count as floor(256 * x). An anchor's positives
    are its `positives` best other rows of the same label. For each, the result has the `negatives` best rows of other labels
    whose score lies within `percent` of the positive's. Equal scores go by the smaller id. Fewer rows are returned
    where there are fewer; a positive without any gives no row.

    `is_anchor` is a condition on `rows`. Ids and labels are whole numbers; rows where one is null take no part, nor do those
    that `integer_vectors` leaves out or whose vector differs in length from that of the smallest id. Rows that
    repeat an id count as one: that of the smallest label, then vector. An empty table gives no rows."""
    flagged = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).filter("id is not null and label is not null")
    whole = integer_vectors(flagged, "vector", id="id", label="label", is_anchor="is_anchor").drop("row")
    # Any directions are right; those of some rows are near some others.
    some = [np.frombuffer(row.vector, "<i4") for row in whole.orderBy("id", "label", "vector").select("vector").limit(directions).collect()]
    length = len(some[0]) if some else 1
    some = np.array([vector for vector in some if len(vector) == length] or [[1]], float)
    references = some / np.maximum(np.linalg.norm(some, axis=1, keepdims=True), 1)
    whole = whole.filter(F.octet_length("vector") == 4 * length)
    corpus = whole.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    corpus = stored(_with_angles(corpus, references))
    count, anchor_count = corpus.agg(F.count("*"), F.count_if("is_anchor")).first()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lanes = min(-(-count // ROWS), tasks) or 1, -(-anchor_count // ANCHORS) or 1

    anchors = corpus.filter("is_anchor").select("id", "label", "vector", "angles")
    limits = [F.array(F.lit(limit).cast("long")).alias(name) for limit, name in ((-ANY, "lows"), (ANY, "highs"))]
    liked = stored(_best(corpus, anchors.select("*", *limits), lanes, positives, same_label=True))
    limit = [F.floor((F.col("score") * p + more) / 100).cast("long") for p, more in ((percent[0], 99), (percent[1], 0))]
    limits = liked.select(F.col("anchor_id").alias("id"), F.struct("rank", limit[0].alias("low"), limit[1].alias("high")).alias("limit"))
    limits = limits.groupBy("id").agg(F.sort_array(F.collect_list("limit")).alias("limits"))
    asking = anchors.join(limits, "id").select("id", "label", "vector", "angles", F.col("limits.low").alias("lows"), F.col("limits.high").alias("highs"))
    found = _best(corpus, asking, lanes, negatives, same_label=False)
    liked = liked.select("anchor_id", (F.col("rank") - 1).cast("long").alias("request"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(liked, ["anchor_id", "request"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
