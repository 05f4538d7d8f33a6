"""Returns from price bars: bar to bar, per sliding window, and a literal
pairwise fold of each window.

Throughout, r(a, b) = (a - b) / b, NULL when a or b is NULL or b is 0.  Bars
are ordered per symbol (exact text) by ts, then the vendor tag `id` with
NULL first, then bar_id.  A repeated bar_id is one bar, and NaN or infinite
values count as NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.functions.columns import (
    bar_order_key,
    duration_seconds,
    epoch_micros,
    finite_or_null,
    simple_return,
)
from tickstats.operators.sequence import with_previous
from tickstats.schemas import NUMBER_FIELDS, PRICE_FIELDS

WINDOW_SIZE = "15 seconds"
WINDOW_SLIDE = "10 seconds"


def clean_bars(bars: DataFrame, *more: str) -> DataFrame:
    """bar_id, symbol, ts, id and the five numbers with NaN and +-Infinity as
    NULL, and the columns named by `more`.  Works for ticks too: a `message_id` column stands in for bar_id."""
    if "bar_id" not in bars.columns and "message_id" in bars.columns:
        bars = bars.withColumnRenamed("message_id", "bar_id")
    if "id" not in bars.columns:
        bars = bars.withColumn("id", F.lit(None).cast("string"))
    return bars.select(
        "bar_id",
        "symbol",
        "ts",
        "id",
        *[finite_or_null(c).alias(c) for c in NUMBER_FIELDS],
        *more,
    )


def tick_returns(bars: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Bar-to-bar returns: symbol, bar_id, ts, open/high/low/close_return and
    the current bar's volume.  Every bar but a symbol's first gives one row.

    Bars with NULL prices still take part and still serve as previous bars.
    The previous-bar lookup is partitioned by (symbol, minute), not by symbol,
    so a symbol holding a large share of the rows is spread over many tasks.
    """
    clean = clean_bars(bars)
    paired = with_previous(
        clean,
        key="symbol",
        time_col="ts",
        order_key=bar_order_key(),
        carry=PRICE_FIELDS,
        dedupe_on="bar_id",
        bucket_seconds=bucket_seconds,
    )
    return paired.filter(F.col("prev").isNotNull()).select(
        "symbol",
        "bar_id",
        "ts",
        *[simple_return(F.col(p), F.col(f"prev.{p}")).alias(f"{p}_return") for p in PRICE_FIELDS],
        "volume",
    )


def derive_history(returns: DataFrame) -> DataFrame:
    """History rows from bar-to-bar returns: symbol, bar_id, open_return and
    close_return with NULL as 0.0, the shape the running statistics consume."""
    return returns.select(
        "symbol",
        "bar_id",
        F.coalesce("open_return", F.lit(0.0)).alias("open_return"),
        F.coalesce("close_return", F.lit(0.0)).alias("close_return"),
    )


def _windowed(bars: DataFrame, size: str, slide: str) -> DataFrame:
    """Distinct clean bars with the `window` struct of every window holding
    them (one or more rows per bar for sliding windows).

    Rows sharing a bar_id are identical copies, so DISTINCT over the cleaned
    columns keeps one per bar; unlike dropDuplicates (whose `first` buffers
    over strings force a sort-based aggregate) it is a hash aggregate with a
    map-side partial step."""
    distinct = clean_bars(bars).distinct()
    return distinct.withColumn("window", F.window("ts", size, slide))


def pane_seconds(size: str, slide: str) -> int:
    """The longest stretch of time that every window holds whole or not at all."""
    return math.gcd(duration_seconds(size), duration_seconds(slide))


def first_and_last(order: Column) -> list[Column]:
    """Aggregates of a group of bars: n_ticks, and `first` and `last`, its ends in `order` with the numbers of each."""
    end = F.struct(order.alias("order"), *[F.col(c) for c in NUMBER_FIELDS])
    return [F.count(F.lit(1)).alias("n_ticks"), F.min_by(end, order).alias("first"), F.max_by(end, order).alias("last")]


def combined_panes() -> list[Column]:
    """The same aggregates of neighbouring groups together."""
    return [
        F.sum("n_ticks").alias("n_ticks"),
        F.min_by("first", F.col("first.order")).alias("first"),
        F.max_by("last", F.col("last.order")).alias("last"),
    ]


def end_returns(first: str = "first", last: str = "last") -> list[Column]:
    """The four returns from one end of a window to the other, and the last bar's volume."""
    returns = [simple_return(F.col(f"{last}.{p}"), F.col(f"{first}.{p}")).alias(f"{p}_return") for p in PRICE_FIELDS]
    return [*returns, F.col(f"{last}.volume").alias("volume")]


def window_returns(
    bars: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    min_ticks: int = 2,
) -> DataFrame:
    """First-to-last returns per symbol and event-time window.

    Windows start at whole multiples of `slide` since the epoch and hold ts
    in [start, start + size).  Windows with fewer than `min_ticks` bars give
    no row.

    Bars are shuffled once, by symbol and stretch of time: all windows that start in
    one stretch are computed where its bars are.  There, bars are summed up by pane first, and windows
    are put together from panes.  A bar goes to a second stretch only near its border,
    and a heavy symbol is split across its stretches.
    """
    size_us, slide_us = duration_seconds(size) * 1_000_000, duration_seconds(slide) * 1_000_000
    pane_us = pane_seconds(size, slide) * 1_000_000
    stretch_us = slide_us * max(60, 4 * size_us // slide_us)
    earliest = lambda at: F.floor((at - size_us) / slide_us) * slide_us + slide_us
    latest = lambda at: F.floor(at / slide_us) * slide_us
    stretch = lambda start: F.floor(start / stretch_us)

    at = epoch_micros("ts")
    dealt = clean_bars(bars).withColumn("_stretch", F.explode(F.sequence(stretch(earliest(at)), stretch(latest(at)))))
    # Copies of a bar are identical, so DISTINCT keeps one of each; it and both sums below need no other shuffle.
    dealt = dealt.repartition("symbol", "_stretch").distinct()
    panes = dealt.groupBy("symbol", "_stretch", (F.floor(at / pane_us) * pane_us).alias("_pane")).agg(*first_and_last(bar_order_key()))
    starts = F.sequence(earliest(F.col("_pane")), latest(F.col("_pane")), F.lit(slide_us).cast("long"))
    windows = panes.withColumn("_start", F.explode(starts)).filter(stretch(F.col("_start")) == F.col("_stretch"))
    windows = windows.groupBy("symbol", "_stretch", "_start").agg(*combined_panes())
    return windows.filter(F.col("n_ticks") >= min_ticks).select(
        "symbol",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + size_us).alias("window_end"),
        "n_ticks",
        *end_returns(),
    )


def restated_returns(
    bars: DataFrame,
    allowed: str = "30 minutes",
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    min_ticks: int = 2,
) -> DataFrame:
    """Window returns that late bars change: those of `window_returns` whose window holds a bar that arrived
    (`ingested_at`) more than `allowed` after the window's end.

    Adds `late_ticks`, the number of such bars, and `old_open_return` and `old_close_return`, the returns without them (NULL
    with fewer than `min_ticks` other bars).  Of copies of a bar, the first to arrive counts.

    Late bars are few, so their windows are found first, from three columns, and only bars of these windows are shuffled.
    """
    late = F.col("ingested_at") > F.col("window.end") + F.expr(f"interval {allowed}")
    windowed = lambda rows: rows.withColumn("window", F.window("ts", size, slide))
    touched = windowed(bars.select("symbol", "ts", "ingested_at")).filter(late).select("symbol", "window").distinct()
    cleaned = clean_bars(bars).columns
    arrived = clean_bars(bars, "ingested_at")
    held = windowed(arrived).join(touched, ["symbol", "window"], "left_semi")
    held = held.groupBy(*cleaned, "window").agg(F.min("ingested_at").alias("ingested_at")).withColumn("_late", late)
    order, in_time = bar_order_key(), F.when(~F.col("_late"), bar_order_key())
    end = F.struct(*[F.col(c) for c in NUMBER_FIELDS])
    ends = held.groupBy("symbol", "window").agg(
        *first_and_last(order),
        F.count_if("_late").alias("late_ticks"),
        F.min_by(end, in_time).alias("old_first"),
        F.max_by(end, in_time).alias("old_last"),
    )
    known = F.col("n_ticks") - F.col("late_ticks") >= min_ticks
    old = [
        F.when(known, simple_return(F.col(f"old_last.{p}"), F.col(f"old_first.{p}"))).alias(f"old_{p}_return")
        for p in ("open", "close")
    ]
    return ends.filter((F.col("n_ticks") >= min_ticks) & (F.col("late_ticks") > 0)).select(
        "symbol",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n_ticks",
        "late_ticks",
        *end_returns(),
        *old,
    )


def tumbling_returns(bars: DataFrame, size: str = WINDOW_SIZE, min_ticks: int = 2) -> DataFrame:
    """Window returns over non-overlapping windows: every bar in exactly one."""
    return window_returns(bars, size=size, slide=size, min_ticks=min_ticks)


def window_fold(bars: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """A literal, order-dependent pairwise fold of each window's bars.

    Per symbol and window, bars are sorted; the accumulator x starts as the
    first bar, and each next bar y turns it into high = r(x.high, y.high),
    low = r(x.low, y.low), open = r(x.close, y.close), close =
    r(x.open, y.open), volume = x.volume.  Open and close are swapped and
    the later bar is the divisor in that formula; it is kept to compare with
    feeds computed that way, while `window_returns` is the first-to-last
    return.
    A one-bar window returns its raw prices.

    The fold is order-dependent, so each window's bars are gathered into one
    sorted array; a window spans `size` of one symbol's time, so the array is
    bounded by the feed rate, not by the table size.
    """
    windowed = _windowed(bars, size, slide)
    item = F.struct(
        bar_order_key().alias("k"),
        *[F.col(c) for c in NUMBER_FIELDS],
    )
    grouped = windowed.groupBy("symbol", "window").agg(F.array_sort(F.collect_list(item)).alias("bars"))

    first = F.col("bars")[0]
    start = F.struct(*[first[c].alias(c) for c in NUMBER_FIELDS])

    def step(x, y):
        return F.struct(
            simple_return(x["close"], y["close"]).alias("open"),
            simple_return(x["high"], y["high"]).alias("high"),
            simple_return(x["low"], y["low"]).alias("low"),
            simple_return(x["open"], y["open"]).alias("close"),
            x["volume"].alias("volume"),
        )

    rest = F.slice("bars", 2, F.size("bars") - 1)
    folded = grouped.select(
        "symbol",
        "window",
        F.size("bars").cast("long").alias("n_ticks"),
        F.aggregate(rest, start, step).alias("x"),
    )
    return folded.select(
        "symbol",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n_ticks",
        *[F.col(f"x.{c}").alias(c) for c in NUMBER_FIELDS],
    )


def rewindow_returns(returns: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Assign each window return to every sliding window holding its last
    instant (window_end minus one microsecond): a second level of windowing
    over the returns themselves.  With 15 s windows sliding by 10 s that is two rows per
    return.  A pure projection: no shuffle.
    """
    size_us = duration_seconds(size) * 1_000_000
    slide_us = duration_seconds(slide) * 1_000_000
    copies = -(-size_us // slide_us)
    instant = epoch_micros("window_end") - F.lit(1)
    expanded = returns.select(
        "symbol",
        "window_start",
        "window_end",
        "open_return",
        "close_return",
        instant.alias("_instant"),
        F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_k"),
    ).withColumn(
        "_start",
        F.floor(F.col("_instant") / F.lit(slide_us)) * F.lit(slide_us) - F.col("_k") * F.lit(slide_us),
    )
    return expanded.filter(F.col("_instant") < F.col("_start") + F.lit(size_us)).select(
        "symbol",
        "window_start",
        "window_end",
        F.timestamp_micros(F.col("_start")).alias("rewindow_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("rewindow_end"),
        "open_return",
        "close_return",
    )
