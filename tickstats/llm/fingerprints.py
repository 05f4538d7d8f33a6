"""Document fingerprints from closed syncmers, in DataFrame functions only.

A run of fourteen characters holds three pieces of twelve. It is a syncmer if the smallest hash of a piece
is that of its first or last one. Whether a run is chosen depends on nothing around it, so texts that share
a passage choose the same runs there. A chosen run goes by that hash, and a fingerprint
keeps the smallest ones, which estimates the Jaccard likeness of two texts' runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstats.llm.columns import id_and_text

KEPT = 64


def with_pieces(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Adds `name`, a hash for each 12 neighbouring characters of `text`, by their start. White space
    characters are alike, and case counts. A shorter text is one piece."""
    spaced = F.translate(text, "\n\t\r\f\x0b", "     ")
    # Looks 12 characters ahead from each one, and from the end, so that an empty text has a piece, too.
    found = F.regexp_extract_all(spaced, F.lit("(?s)(?=(.{0,12})).?"), F.lit(1))
    rows = rows.withColumn(name, F.transform(found, lambda piece: F.xxhash64(piece)))
    return rows.withColumn(name, F.slice(name, 1, F.greatest(F.size(name) - 12, F.lit(1))))


def with_syncmers(rows: DataFrame, pieces: str, name: str, kept: int = KEPT) -> DataFrame:
    """Adds `name`, the `kept` smallest hashes of the closed syncmers among runs of three of the hashes in the
    column `pieces`. A run goes by its smallest piece, so only small pieces need a look at their neighbours.
    A text without any, such as a shorter one, goes by the hash of all its pieces."""
    highest = F.lit((1 << 63) - 1)
    share = F.least(F.lit(2 * kept) / F.greatest(F.size(pieces), F.lit(1)), F.lit(1))
    limit = F.least(F.floor(share * (1 << 32)), F.lit((1 << 32) - 1)) - (1 << 31)

    def runs(limit: Column) -> Column:
        def smallest(piece: Column, i: Column) -> Column:
            """Whether a run begins or ends with `piece` and has no smaller one."""
            begun = (piece <= F.get(pieces, i + 1)) & (piece <= F.get(pieces, i + 2))
            return (piece <= limit) & (begun | ((piece <= F.get(pieces, i - 1)) & (piece <= F.get(pieces, i - 2))))

        return F.slice(F.sort_array(F.array_distinct(F.filter(pieces, smallest))), 1, kept)

    # Each step reads the column of the one before.
    rows = rows.withColumn("_limit", F.shiftleft(limit, 32).bitwiseOR(F.lit((1 << 32) - 1)))
    rows = rows.withColumn(name, runs(F.col("_limit")))
    # Texts that repeat themselves may have too few runs below the limit.
    enough = (F.size(name) == kept) | (F.col("_limit") == highest)
    rows = rows.withColumn(name, F.when(enough, F.col(name)).otherwise(runs(highest)))
    whole = F.array(F.xxhash64(pieces))
    return rows.withColumn(name, F.when(F.size(name) == 0, whole).otherwise(F.col(name))).drop("_limit")


def with_fingerprint(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Adds `name`, the sorted hashes of `text`. Equal texts have equal fingerprints."""
    return with_syncmers(with_pieces(rows, text, "_pieces"), "_pieces", name).drop("_pieces")


def as_string(hashes: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def likeness(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Of the smallest hashes in either fingerprint, the share that is in both: 0 to 1."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, kept)
    return F.size(F.array_intersect(F.array_intersect(a, b), smallest)) / F.size(smallest)


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, text and fingerprint (a string) of every whole text; null texts are empty,
    and repeated rows, null ids and empty tables pass through row by row."""
    rows = with_fingerprint(id_and_text(docs, id_column, text_column), F.col("text"), "hashes")
    return rows.select("doc_id", "text", as_string(F.col("hashes")).alias("fingerprint"))


def _bucket(key: Column, edges: list[int]) -> Column:
    """How many of the sorted `edges` are at most `key`, by binary search; 0 for null."""
    if not edges:
        return F.lit(0)
    table = F.array(*map(F.lit, edges))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(edges).bit_length()))])
    ahead = lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), ahead)


def with_next(
    rows: DataFrame, columns: list[str], buckets: int, derive: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Adds `next_<column>` for each of `columns`: its value in the row of the next
    smaller doc_id, and for the smallest that of the largest. Null ids are smallest; rows that share an id
    are ordered by their hash. `derive` may add some of the columns from the others, row by row.

    Rows are dealt into ranges of ids, and each range also gets the first row of the next one,
    so no task sees more than a range and each row moves once. Columns are derived after that choice: once for
    each row and each first one."""
    shares = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    found = rows.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] if buckets > 1 else []
    edges = sorted(set(found or []))
    dealt = rows.withColumn("_bucket", _bucket(F.col("doc_id"), edges)).withColumn("_guest", F.lit(0))
    tops = sorted(dealt.groupBy("_bucket").agg(F.max("doc_id")).collect(), reverse=True)
    # The first row of each range is a guest at the end of the range above; that of the highest, of the lowest.
    hosts = [tops[-1], *tops[:-1]] if tops else []
    top = T.StructType([T.StructField("_top", rows.schema["doc_id"].dataType), T.StructField("_bucket", T.IntegerType())])
    # One row per range, so a broadcast holds it.
    hosted = rows.sparkSession.createDataFrame([(found[1], above[0]) for found, above in zip(tops, hosts, strict=True)], top)
    guests = rows.join(F.broadcast(hosted), F.col("doc_id").eqNullSafe(F.col("_top"))).drop("_top").withColumn("_guest", F.lit(1))
    order = Window.partitionBy("_bucket").orderBy("_guest", F.desc_nulls_last("doc_id"), F.xxhash64(*columns))
    following = {f"next_{name}": F.lead(name).over(order) for name in columns}
    return derive(dealt.unionByName(guests)).withColumns(following).filter("_guest = 0").drop("_bucket", "_guest")
