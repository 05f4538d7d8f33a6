"""Feed quality report: what the bar feed delivered, per symbol and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.columns import bar_order_key, is_finite, utc_date
from tickstats.operators.history import classify_history_lines, history_symbol
from tickstats.operators.returns import clean_bars
from tickstats.operators.sequence import with_previous
from tickstats.schemas import NUMBER_FIELDS, PRICE_FIELDS

LATE_AFTER_SECONDS = 3600
GAP_SECONDS = 300


def feed_quality(bars: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per symbol and UTC day of `ts`: rows delivered, distinct bars, repeated
    rows, and the bars with a NULL price, a NaN or infinite price or volume,
    a zero price, zero volume, or an arrival (`ingested_at`) more than
    `late_after_seconds` after `ts`.

    Copies of a bar are identical, so the flags are taken once per bar in a
    first aggregation by bar (partial, map-side), then summed per symbol and
    day; no task holds more than one bar's copies or one symbol-day's sums.
    """
    any_null = F.lit(False)
    any_zero = F.lit(False)
    for p in PRICE_FIELDS:
        any_null = any_null | F.col(p).isNull()
        any_zero = any_zero | F.coalesce(F.col(p) == 0, F.lit(False))
    any_non_finite = F.lit(False)
    for c in NUMBER_FIELDS:
        any_non_finite = any_non_finite | F.coalesce(~is_finite(c), F.lit(False))
    late = (F.unix_micros("ingested_at") - F.unix_micros("ts")) > F.lit(late_after_seconds * 1_000_000)

    def flag(condition):
        return F.max(F.when(condition, 1).otherwise(0))

    per_bar = bars.groupBy("symbol", utc_date("ts").alias("day"), "bar_id").agg(
        F.count(F.lit(1)).alias("copies"),
        flag(any_null).alias("null_price"),
        flag(any_non_finite).alias("non_finite"),
        flag(any_zero).alias("zero_price"),
        flag(F.coalesce(F.col("volume") == 0, F.lit(False))).alias("zero_volume"),
        flag(F.coalesce(late, F.lit(False))).alias("late"),
    )
    return per_bar.groupBy("symbol", "day").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("bars"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum("null_price").cast("long").alias("null_price_bars"),
        F.sum("non_finite").cast("long").alias("non_finite_bars"),
        F.sum("zero_price").cast("long").alias("zero_price_bars"),
        F.sum("zero_volume").cast("long").alias("zero_volume_bars"),
        F.sum("late").cast("long").alias("late_bars"),
    )


def bar_gaps(bars: DataFrame, min_gap_seconds: int = GAP_SECONDS, bucket_seconds: int = 60) -> DataFrame:
    """Quiet stretches: per symbol, each pair of consecutive distinct bars
    (in bar order) more than `min_gap_seconds` apart, as symbol, bar_id (the
    bar ending the gap), gap_start, gap_end and gap_seconds.

    Uses the same (symbol, hour)-partitioned previous-bar lookup as the
    bar-to-bar returns, so a heavy symbol is spread over many tasks; a gap
    spanning empty hours is found through the carried last bar.
    """
    paired = with_previous(
        clean_bars(bars),
        key="symbol",
        time_col="ts",
        order_key=bar_order_key(),
        carry=("ts",),
        dedupe_on="bar_id",
        bucket_seconds=bucket_seconds,
    )
    gap_us = F.unix_micros("ts") - F.unix_micros("prev.ts")
    return paired.filter(F.col("prev").isNotNull() & (gap_us > F.lit(min_gap_seconds * 1_000_000))).select(
        "symbol",
        "bar_id",
        F.col("prev.ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (gap_us / F.lit(1_000_000.0)).alias("gap_seconds"),
    )


def history_coverage(lines: DataFrame, live: DataFrame) -> DataFrame:
    """Per symbol: history files read, data lines kept, lines rejected for
    their field count or for a bad number, and live window returns — how
    much the running statistics lean on history.  One row per symbol with
    history files or live returns; missing counts are 0.

    Each input is reduced to one row per symbol first (partial
    aggregation), so the joins are between per-symbol tables.
    """
    files = (
        lines.filter(F.col("line_no") == 1)
        .groupBy(history_symbol(F.col("file_path")).alias("symbol"))
        .agg(F.count(F.lit(1)).alias("history_files"))
    )
    reasons = classify_history_lines(lines).groupBy("symbol").agg(
        F.count_if(F.col("reason").isNull()).alias("history_rows"),
        F.count_if(F.col("reason") == "field_count").alias("field_count_rejects"),
        F.count_if(F.col("reason") == "bad_number").alias("bad_number_rejects"),
    )
    windows = live.groupBy("symbol").agg(F.count(F.lit(1)).alias("live_windows"))
    joined = files.join(reasons, "symbol", "full_outer").join(windows, "symbol", "full_outer")
    counts = ["history_files", "history_rows", "field_count_rejects", "bad_number_rejects", "live_windows"]
    return joined.select("symbol", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
