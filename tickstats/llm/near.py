"""Near-duplicate search: an exact join of word-shingle sets by Jaccard likeness.

Two sets of sizes m and n that are alike enough differ in at most d = (m + n)(1 - t)/(1 + t)
shingles. Hashing shingles into parts and taking the XOR of each part gives a
sketch in which every differing shingle changes at most one part. So if sets have
more than d parts, some part is equal, and a join on single parts finds every pair. Sets
are sketched per band of sizes, since d grows with size. A second sketch of
parity bits rules out most pairs that share a part by chance: the bits that differ can't outnumber the
shingles that do. The remaining pairs are verified on their full sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.llm.columns import Steps, binary_rows, chunks, flat_bytes, hashed_words, id_and_text, mix, stored, whole_groups, with_id
from tickstats.llm.graph import components

SKETCH_BITS = 512
#: How many sets of a crowded key all others are first compared with.
PIVOTS = 16
#: In how many shares the keys of all sets are joined, one after another.
PASSES = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `words` words, with A-Z in
    lower case. A text of fewer words is one run; one without words has none."""
    return [found for part in chunks(texts) for found in _shingle_sets(part, words)]


def _shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    data, starts = flat_bytes(texts)
    hashes, at = hashed_words(_LOWER[data], starts)
    runs = max(len(hashes) - words + 1, 0)
    mixed = np.zeros(runs, np.uint64)
    for i in range(words):
        mixed += hashes[i : i + runs] * (mix(_PLACES[:1] + np.uint64(i)) | np.uint64(1))
    mixed = mix(mixed)
    sets = []
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if end - begin >= words:
            sets.append(np.unique(mixed[begin : end - words + 1]))
        elif end > begin:
            short = (hashes[begin:end] * _PLACES[1]).tolist()
            sets.append(mix(np.array([hash(tuple(short)) & 0xFFFFFFFFFFFFFFFF], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


@lru_cache(maxsize=4096)
def band(number: int, percent: int) -> tuple[int, int, int]:
    """The sizes (first, and first beyond) of a band, and its sets' number of parts.

    Parts beyond d + 1 allow for parts that hold no shingle of a set: such parts are left
    out of the join, unless a set has so many that they might be all it shares."""
    low = 1 if number == 0 else band(number - 1, percent)[1]
    high = max(low + 1, low * 3 // 2)
    differ = 2 * (high - 1) * (100 - percent) // (100 + percent)
    spare = 1 + math.ceil(1.5 * (differ + 1) * math.exp(-low * percent / 100 / (differ + 1)))
    return low, high, differ + 1 + spare if differ else 0


@lru_cache(maxsize=65536)
def bands_of(size: int, percent: int) -> tuple[int, ...]:
    """The band of a size, and all later ones in which larger sets can be alike enough."""
    number = 0
    while band(number, percent)[1] <= size:
        number += 1
    last = number
    while band(last, percent)[1] <= size * 100 // percent:
        last += 1
    return tuple(range(number, last + 1))


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The join keys of a set: one for each part of its sketch, in each of its bands."""
    keys = []
    for number in bands_of(len(shingles), percent):
        low, high, parts = band(number, percent)
        if not parts:
            continue
        part = (shingles >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        held, first = np.unique(part[order], return_index=True)
        sketch = np.zeros(parts, np.uint64)
        sketch[held] = np.bitwise_xor.reduceat(shingles[order], first)
        differ = 2 * (high - 1) * (100 - percent) // (100 + percent)
        used = held if parts - len(held) < parts - differ else np.arange(parts)
        keys.append(mix(sketch[used] ^ mix(used.astype(np.uint64) + np.uint64(number << 32 | 1))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def parity_bits(shingles: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """`bits` parities (a power of two): each shingle flips one."""
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def sharp_bits(shingles: np.ndarray) -> bytes:
    """Parities that grow with the set, at least two for each shingle. In large sets that are not alike, more shingles
    differ than SKETCH_BITS can show."""
    return parity_bits(shingles, max(SKETCH_BITS, 1 << (2 * len(shingles) - 1).bit_length()))


def differing_bits(one: np.ndarray, other: np.ndarray) -> int:
    """How many parities differ, at the length of the shorter sketch."""
    length = min(len(one), len(other))
    one, other = (np.bitwise_xor.reduce(bits.reshape(-1, length), axis=0) for bits in (one, other))
    return int(np.bitwise_count(one ^ other).sum(dtype=np.int64))


def sketched(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, size, set_key (equal for equal sets), bits and keys of each text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), words)
            digests = [np.array([s.sum(), np.bitwise_xor.reduce(mix(s))], np.uint64).tobytes() for s in sets]
            keys = [part_keys(s, percent).view(np.int64) for s in sets]
            offsets = np.concatenate(([0], np.cumsum(list(map(len, keys))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(list(map(len, sets)), pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(list(map(parity_bits, sets)), pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys) if keys else [], pa.int64())),
                ],
                ["doc_id", "size", "set_key", "bits", "keys"],
            )

    return rows.mapInArrow(sketch, with_id(rows, "size long", "set_key binary", "bits binary", "keys array<long>"))


def _pairs_within(groups: np.ndarray, leads: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with equal groups in sorted groups whose earlier row leads, by their
    distance: later rows, earlier rows."""
    earlier, distance = np.flatnonzero(leads), 0
    while len(earlier):
        distance += 1
        earlier = earlier[earlier < len(groups) - distance]
        earlier = earlier[groups[earlier] == groups[earlier + distance]]
        yield earlier + distance, earlier


def _part(row: Column, rows: Column, block: int) -> Column:
    """Deals `rows` rows into parts of about `block`."""
    return F.pmod(F.xxhash64(row, F.lit(1)), F.ceil(rows / block))


def shared_parts(steps: Steps, keyed: DataFrame) -> DataFrame:
    """key, together (how many sets have it), node, size and bits for each key that sets share.

    Keys take more room than anything else here, and most belong to one set. They are
    gone through in PASSES shares of the key space, so that only one share is on disk as shuffle files."""
    found = []
    for number in range(PASSES):
        parts = keyed.select(F.explode("keys").alias("key"), "node").filter(F.pmod("key", F.lit(PASSES)) == number)
        # Counts come from a partial aggregate, so that a part which very many sets share isn't gathered in a task.
        together = parts.groupBy("key").agg(F.count("*").alias("together")).filter("together > 1")
        shared = parts.join(together, "key").select("key", "node", "together")
        found.append(steps.store(f"shared-{number}", shared.join(keyed.select("node", "size", "bits"), "node")))
    return reduce(DataFrame.union, found)


def dealt_to_pivots(shared: DataFrame, block: int) -> DataFrame:
    """group, leads, rank, node, size, root and bits: rows of one group are to be compared with those before
    them (by rank) that lead.

    A key of up to `block` rows is a group in which all lead. More rows are dealt into
    several groups, each with the same few pivots, which alone lead. As pivots have the lowest ranks
    of their key, sets that are all alike end up linked to one."""
    crowded = F.col("together") > block
    pivot = (F.col("rank") / 2.0**64 + 0.5) * F.col("together") < PIVOTS
    everywhere = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("together") / block) - 1)
    parts = F.when(crowded & pivot, everywhere).otherwise(F.array(_part(F.col("node"), F.col("together"), block)))
    rows = shared.withColumn("leads", ~crowded | pivot).withColumn("part", F.explode(parts))
    return rows.select(F.xxhash64("key", "part").alias("group"), "leads", "rank", "node", "size", F.col("node").alias("root"), "bits")


def dealt_across_roots(shared: DataFrame, block: int) -> DataFrame:
    """The same columns, in groups that bring together any two rows of a key with different roots.

    Crowded keys are cut into blocks, and each pair of blocks is a group. Roots with more than `block`
    rows have blocks of their own, which are never paired with each other."""
    columns = [F.lit(True).alias("leads"), "rank", "node", "size", "root", "bits"]
    few = shared.filter(F.col("together") <= block).select(F.xxhash64("key", F.lit(0)).alias("group"), *columns)
    many = shared.filter(F.col("together") > block)
    large = many.groupBy("key", "root").agg(F.count("*").alias("alike")).filter(F.col("alike") > block)
    many = many.join(large, ["key", "root"], "left")
    own = F.when(F.col("alike").isNotNull(), F.col("root"))
    part = F.coalesce(_part(F.col("node"), F.col("alike"), block), _part(F.col("root"), F.col("together"), block))
    many = many.withColumn("own", own).withColumn("block", F.xxhash64("own", F.lit(0), part))
    blocks = many.select("key", "block", "own").distinct()
    others = blocks.select("key", F.col("block").alias("other"), F.col("own").alias("others"))
    apart = F.col("own").isNull() | F.col("others").isNull() | (F.col("own") != F.col("others"))
    pairs = blocks.join(others, "key").filter((F.col("block") <= F.col("other")) & apart)
    both = F.explode(F.array_distinct(F.array("block", "other"))).alias("block")
    pairs = pairs.select("key", F.xxhash64("key", "block", "other").alias("group"), both)
    return few.union(many.join(pairs, ["key", "block"]).select("group", *columns))


def candidate_pairs(dealt: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs (a, b) of nodes in one group of `dealt` that may be alike by their bits, and have
    different roots. With `closest`, one row for each node a that may be in such a pair, with its
    closest node of lower rank, or itself if it has none. Only pairs that pass leave a task."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            group, node, size, root = (table.column(name).to_numpy() for name in ("group", "node", "size", "root"))
            leads = table.column("leads").to_numpy()
            bits = flat_bytes(table.column("bits").combine_chunks())[0].view(np.uint64).reshape(len(group), -1)
            first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            mixed = np.minimum.reduceat(root, first) != np.maximum.reduceat(root, first)
            rows = np.flatnonzero(np.repeat(mixed, np.diff(np.append(first, len(group)))))
            group, node, size, root, leads, bits = group[rows], node[rows], size[rows], root[rows], leads[rows], bits[rows]
            best, partner, found = np.full(len(group), SKETCH_BITS + 1), np.arange(len(group)), []
            # Rows that don't lead aren't compared with each other here, so any of them may have a pair.
            touched = ~leads
            for a, b in _pairs_within(group, leads):
                apart = root[a] != root[b]
                a, b = a[apart], b[apart]
                differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
                alike = differ * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
                a, b, differ = a[alike], b[alike], differ[alike]
                if closest:
                    touched[a] = touched[b] = True
                    closer = differ < best[a]
                    best[a[closer]], partner[a[closer]] = differ[closer], b[closer]
                elif len(a):
                    found.append(np.stack((node[a], node[b], differ)))
            if closest:
                a = np.flatnonzero(touched)
                found = [np.stack((node[a], node[partner[a]], best[a]))]
            if found:
                a, b, differ = np.unique(np.concatenate(found, axis=1), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(differ)], ["a", "b", "differ"])

    pairs = dealt.repartition("group").sortWithinPartitions("group", "rank").mapInArrow(compare, "a long, b long, differ long")
    if closest:
        return pairs.groupBy("a").agg(F.min(F.struct("differ", "b")).alias("best")).select("a", "best.b")
    return pairs.select("a", "b").distinct()


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be alike by their sharp parities. These take a small part of the space of full sets, which
    then have to be sent for few pairs only."""
    left = sets.select(F.col("node").alias("a"), F.col("size").alias("left_size"), F.col("sharp").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("size").alias("right_size"), F.col("sharp").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("left_size").to_numpy() + batch.column("right_size").to_numpy()
            both = zip(batch.column("left"), batch.column("right"), strict=True)
            differ = [differing_bits(*(np.frombuffer(bits.as_buffer(), np.uint8) for bits in pair)) for pair in both]
            alike = np.array(differ, np.int64) * (100 + percent) <= sizes * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets (node, shingles) have the wanted Jaccard likeness."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for one, other in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                common = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
    block: int = 2048,
) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id reachable by links) of each document.

    Texts link if their sets of `words`-word shingles have a Jaccard likeness of `percent` or
    more. Texts without words link with nothing. Equal sets are compared once, however many
    copies there are. Large groups are first joined through each text's closest match; after that, only
    pairs across groups are verified, so no link is lost and no group is spelt out. Where more than
    `block` texts share a part, blocks of about that many are compared in separate tasks.

    Rows that repeat an id are separate texts with that id; null ids only name a component that has
    no other. An empty table gives no rows. Needs a checkpoint folder."""
    rows = id_and_text(docs, id_column, text_column)
    steps = Steps(docs.sparkSession)
    sketches = steps.store("sketches", sketched(rows, words, percent))
    sets = sketches.filter("size > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("bits").alias("bits"), F.first("keys").alias("keys")
    )
    # The numbers are stable because they are stored with the rows.
    keyed = steps.store("keyed", sets.withColumn("node", F.monotonically_increasing_id()))
    texts, sets = stored(sketches.select("doc_id", "size", "set_key")), stored(keyed.select("node", "set_key", "first_id"))
    steps.drop("sketches")
    shared = shared_parts(steps, keyed).withColumn("rank", F.xxhash64("node"))
    steps.drop("keyed")

    closest = steps.store("closest", candidate_pairs(dealt_to_pivots(shared, block), percent, closest=True))
    involved = closest.select(F.col("a").alias("node")).join(sets, "node")
    full = steps.store("full", _full_sets(rows, involved, words))
    close = steps.store("close", verified(closest.filter("a != b"), full, percent))
    steps.drop("closest")
    roots = components(close)
    root = F.coalesce("root", "node").alias("root")
    grouped = shared.join(roots, "node", "left").select("key", "together", "rank", "node", "size", root, "bits")
    rest = steps.store("rest", candidate_pairs(dealt_across_roots(grouped, block), percent, closest=False))
    steps.drop(*(f"shared-{number}" for number in range(PASSES)))
    likely = steps.store("likely", plausible(rest, full, percent))
    linked = steps.store("linked", verified(likely, full, percent))
    steps.drop("full", "rest", "likely")
    roots = components(close.union(linked))
    steps.drop("close", "linked")

    named = sets.join(roots, "node", "left").select("set_key", "first_id", root)
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "root").select("set_key", "component_id")
    return texts.join(named, "set_key", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _full_sets(rows: DataFrame, involved: DataFrame, words: int) -> DataFrame:
    """node, size, sharp parities and shingles of each involved set; repeated ids may give a set twice."""
    texts = rows.join(involved, F.col("doc_id").eqNullSafe(F.col("first_id"))).select("node", "set_key", "text")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), words)
            digests = [np.array([s.sum(), np.bitwise_xor.reduce(mix(s))], np.uint64).tobytes() for s in sets]
            own = [digest == key for digest, key in zip(digests, batch.column("set_key").to_pylist(), strict=True)]
            starts = np.concatenate(([0], np.cumsum(list(map(len, sets)))))
            shingles = binary_rows(np.concatenate(sets), starts) if sets else pa.array([], pa.binary())
            sizes, sharp = pa.array(list(map(len, sets)), pa.int64()), pa.array(list(map(sharp_bits, sets)), pa.binary())
            out = pa.RecordBatch.from_arrays([batch.column("node"), sizes, sharp, shingles], ["node", "size", "sharp", "shingles"])
            yield out.filter(pa.array(own, pa.bool_()))

    return texts.mapInArrow(spell, "node long, size long, sharp binary, shingles binary")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """The rows of `docs` whose id is the smallest of their group of near duplicates, with all their columns. Texts
    without words stay, as does an empty table."""
    groups = near_duplicates(docs, id_column, text_column, words, percent)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col(id_column).eqNullSafe(F.col("_kept")), "left_semi")
