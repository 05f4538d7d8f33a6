"""Previous-row lookup per key that does not put a whole key in one task.

`lag()` over `Window.partitionBy(symbol)` sorts every row of a symbol in a
single task, so one heavy symbol becomes one straggler (or an out-of-memory
failure).  Here rows are partitioned by (key, time bucket) instead:

1. Within each bucket, `lag()` gives the previous row for all rows but the
   bucket's first.
2. Each bucket's last row is found with `max_by` (partial aggregation, one
   row per bucket), and a window over that small summary hands every bucket
   the last row of the key's previous non-empty bucket.
3. The summary is joined back on (key, bucket) — the same keys the window
   in step 1 partitions on, so the large side is shuffled once.

Identical copies of a row (same dedupe column) sort next to each other and
are dropped before the lookup, so deduplication costs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.columns import time_bucket


def with_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    order_key: Column,
    carry: Sequence[str],
    dedupe_on: str,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Rows of `df` (copies sharing `dedupe_on` collapsed to one) with a
    struct column `prev` holding the `carry` columns of the previous row of
    the same `key` in `order_key` order; `prev` is NULL for a key's first row.

    `order_key` must be a total order that starts with `time_col`.
    """
    bucketed = df.withColumn("_bucket", time_bucket(time_col, bucket_seconds)).withColumn("_ord", order_key)
    values = F.struct(*[F.col(c) for c in carry])

    last_per_bucket = bucketed.groupBy(key, "_bucket").agg(F.max_by(values, F.col("_ord")).alias("_last"))
    carried = last_per_bucket.select(
        key,
        "_bucket",
        F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_carry"),
    )

    within = Window.partitionBy(key, "_bucket").orderBy("_ord")
    deduped = (
        bucketed.join(carried, [key, "_bucket"], "inner")
        .withColumn("_prev_dedupe", F.lag(dedupe_on).over(within))
        .filter(F.col("_prev_dedupe").isNull() | (F.col("_prev_dedupe") != F.col(dedupe_on)))
    )
    return deduped.withColumn(
        "prev",
        F.coalesce(F.lag(values).over(within), F.col("_carry")),
    ).drop("_bucket", "_ord", "_carry", "_prev_dedupe")
