"""Return statistics: mean, sample standard deviation and their ratio.

The ratio mean / deviation is called "volatility" in the exported points;
it is a signed, non-annualised Sharpe-style ratio, not a volatility.

Every statistic skips NULL values; n counts rows.  A deviation needs two
values, and a ratio is NULL when the deviation is NULL or 0.  All grouped
statistics are partial aggregates (map-side combine), so a heavy symbol
costs one small row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions import moments as M
from tickstats.functions.columns import safe_divisor, time_bucket, utc_date
from tickstats.operators.returns import WINDOW_SIZE, WINDOW_SLIDE


def _grouped_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    summary = grouped.agg(
        F.count(F.lit(1)).alias("_n"),
        *M.aggregate("open_return").aliased("o"),
        *M.aggregate("close_return").aliased("c"),
    )
    return summary.select(*keys, *M.stats_columns(F.col("_n"), M.Moments.of("o"), M.Moments.of("c")))


def return_stats(returns: DataFrame, by: str | list[str] | None = "symbol") -> DataFrame:
    """Statistics of open_return and close_return per group (or over all rows
    with `by=None`)."""
    keys = [] if by is None else ([by] if isinstance(by, str) else list(by))
    return _grouped_stats(returns, keys)


def return_shape(returns: DataFrame, by: str = "symbol") -> DataFrame:
    """Skewness m3 / m2^1.5 and excess kurtosis m4 / m2^2 - 3 (population
    forms) of both returns per group; NULL when m2 = 0."""
    return returns.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.skewness("open_return").alias("skewness_open"),
        F.skewness("close_return").alias("skewness_close"),
        F.kurtosis("open_return").alias("kurtosis_open"),
        F.kurtosis("close_return").alias("kurtosis_close"),
    )


STATE_COLUMNS = ("symbol", "n", "open_n", "open_mean", "open_m2", "close_n", "close_mean", "close_m2")


def moment_state(rows: DataFrame) -> DataFrame:
    """Per-symbol moment state of return rows: symbol, n (all rows), and for
    open and close the count of non-NULL values, their mean and m2 (NULL
    mean and 0.0 m2 when there are none)."""
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        *M.aggregate("open_return").aliased("open"),
        *M.aggregate("close_return").aliased("close"),
    )


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two moment states symbol by symbol; a symbol in only one side
    keeps its values.  Both sides hold one row per symbol, so the join is
    between two small tables."""
    joined = a.alias("a").join(b.alias("b"), "symbol", "full_outer")

    def side(alias: str, p: str) -> M.Moments:
        return M.Moments(
            F.coalesce(F.col(f"{alias}.{p}_n"), F.lit(0)).cast("long"),
            F.col(f"{alias}.{p}_mean"),
            F.coalesce(F.col(f"{alias}.{p}_m2"), F.lit(0.0)),
        )

    return joined.select(
        "symbol",
        (F.coalesce(F.col("a.n"), F.lit(0)) + F.coalesce(F.col("b.n"), F.lit(0))).cast("long").alias("n"),
        *M.merge(side("a", "open"), side("b", "open")).aliased("open"),
        *M.merge(side("a", "close"), side("b", "close")).aliased("close"),
    )


def history_seed(history: DataFrame) -> DataFrame:
    """Per-symbol moments of cleaned history, which seed the running state:
    symbol, n, open_mean, open_m2, close_mean, close_m2."""
    return moment_state(history).select("symbol", "n", "open_mean", "open_m2", "close_mean", "close_m2")


def latest_stats(history: DataFrame, live: DataFrame) -> DataFrame:
    """Current statistics per symbol over all history rows and all live
    window returns together (a dashboard snapshot)."""
    rows = history.select("symbol", "open_return", "close_return").unionByName(
        live.select("symbol", "open_return", "close_return")
    )
    return return_stats(rows, "symbol")


def daily_return_stats(tick_returns: DataFrame) -> DataFrame:
    """Statistics of bar-to-bar returns per symbol and UTC trading day."""
    with_day = tick_returns.withColumn("day", utc_date("ts"))
    return return_stats(with_day, ["symbol", "day"])


def running_stats(history: DataFrame, live: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Statistics per symbol after each live window return, over the
    symbol's history rows plus its live returns with window_end at or before
    that one.  One row per live (symbol, window_end).

    `history` has symbol, open_return, close_return; `live` has symbol,
    window_end, open_return, close_return.  A symbol without history starts
    empty; a symbol without live returns gives no row.
    """
    return running_from_state(moment_state(history), live, bucket_seconds)


def running_from_state(state: DataFrame, live: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Running statistics of live returns on top of a per-symbol moment state
    (the history seed, or the state a stream has built so far).

    Plan, built so that no task holds a whole symbol:

    1. live rows are cut into (symbol, day) segments; a running window inside
       each segment gives the moments so far within the segment;
    2. per-segment totals (one row per symbol and day) get an exclusive
       prefix over the symbol's earlier segments, merged with the state —
       all on the small summary table;
    3. the prefix is joined back on (symbol, segment), the key the running
       window is already partitioned by, and merged with Chan's formula.

    The prefix sums are shifted by the symbol's first segment mean, which
    keeps the sums of squares well conditioned.
    """
    seg = live.select("symbol", "window_end", "open_return", "close_return").withColumn(
        "_seg", time_bucket("window_end", bucket_seconds)
    )
    within = (
        Window.partitionBy("symbol", "_seg")
        .orderBy("window_end")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = seg.select(
        "symbol",
        "_seg",
        "window_end",
        F.count(F.lit(1)).over(within).alias("r_n"),
        *M.running("open_return", within).aliased("ro"),
        *M.running("close_return", within).aliased("rc"),
    )

    totals = seg.groupBy("symbol", "_seg").agg(
        F.count(F.lit(1)).alias("t_n"),
        *M.aggregate("open_return").aliased("to"),
        *M.aggregate("close_return").aliased("tc"),
    )
    by_seg = Window.partitionBy("symbol").orderBy("_seg")
    before = by_seg.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_seg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def prefix(p: str) -> list:
        n, mean, m2 = F.col(f"{p}_n"), F.col(f"{p}_mean"), F.col(f"{p}_m2")
        shift = F.first(mean, ignorenulls=True).over(whole)
        pn = F.coalesce(F.sum(n).over(before), F.lit(0))
        # Segments of one and the same value have no spread; sums of their means would add some.
        constant = (F.min(mean).over(before) == F.max(mean).over(before)) & (F.max(m2).over(before) == 0)
        pmean = F.when(constant, F.min(mean).over(before)).otherwise(F.sum(n * mean).over(before) / safe_divisor(pn))
        pm2 = F.sum(m2 + n * (mean - shift) * (mean - shift)).over(before) - pn * (pmean - shift) * (pmean - shift)
        pm2 = F.when(constant, F.lit(0.0)).otherwise(pm2)
        return [
            pn.alias(f"p{p}_n"),
            F.when(pn > 0, pmean).alias(f"p{p}_mean"),
            F.when(pn > 0, F.greatest(pm2, F.lit(0.0))).otherwise(F.lit(0.0)).alias(f"p{p}_m2"),
        ]

    prior = totals.select(
        "symbol",
        "_seg",
        F.coalesce(F.sum("t_n").over(before), F.lit(0)).alias("p_n"),
        *prefix("to"),
        *prefix("tc"),
    )
    offsets = prior.join(state, "symbol", "left").select(
        "symbol",
        "_seg",
        (F.col("p_n") + F.coalesce(F.col("n"), F.lit(0))).alias("off_n"),
        *M.merge(M.Moments.of("open"), M.Moments.of("pto")).aliased("oo"),
        *M.merge(M.Moments.of("close"), M.Moments.of("ptc")).aliased("oc"),
    )

    joined = running.join(offsets, ["symbol", "_seg"], "inner")
    open_m = M.merge(M.Moments.of("oo"), M.Moments.of("ro"))
    close_m = M.merge(M.Moments.of("oc"), M.Moments.of("rc"))
    return joined.select(
        "symbol",
        "window_end",
        *M.stats_columns(F.col("off_n") + F.col("r_n"), open_m, close_m),
    )


def restated_stats(history: DataFrame, returns: DataFrame, late: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Running statistics that late ticks change: those of `running_stats`, per symbol from the first window on that has a return
    and holds one of the ticks in `late`.

    `returns` are the window returns over all ticks, late ones included.  Windows before the first touched one are only
    summed up; symbols without a late tick take no part."""
    windows = late.select("symbol", "ts").withColumn("window", F.window("ts", size, slide))
    windows = windows.select("symbol", F.col("window.end").alias("window_end")).distinct()
    touched = returns.join(windows, ["symbol", "window_end"], "left_semi").groupBy("symbol").agg(F.min("window_end").alias("_first"))
    marked = returns.join(touched, "symbol")
    past = history.join(touched, "symbol", "left_semi")
    before = merge_states(moment_state(past), moment_state(marked.filter(F.col("window_end") < F.col("_first"))))
    return running_from_state(before, marked.filter(F.col("window_end") >= F.col("_first")))


def return_alerts(returns: DataFrame, stats: DataFrame, limit: float = 3.0) -> DataFrame:
    """Window returns that lie more than `limit` deviations from the mean of the symbol's history:
    symbol, window_start, window_end, both returns and their scores.

    `stats` are the `return_stats` of the history, a row per symbol. A score is NULL where the return is, or where
    the history has no spread. Symbols without history raise no alert. Works on a stream of returns too."""
    scored = returns.join(stats, "symbol").select(
        "symbol",
        "window_start",
        "window_end",
        "open_return",
        "close_return",
        *[
            ((F.col(f"{p}_return") - F.col(f"avg_{p}_return")) / safe_divisor(F.col(f"std_{p}_return"))).alias(f"{p}_score")
            for p in ("open", "close")
        ],
    )
    return scored.filter((F.abs("open_score") > limit) | (F.abs("close_score") > limit))


SHAPE_COLUMNS = ("symbol", "n") + tuple(f"{p}_{part}" for p in ("open", "close") for part in ("shift", "n", "s1", "s2", "s3", "s4"))


def shape_state(history: DataFrame) -> DataFrame:
    """Per-symbol state for running skewness and kurtosis: n (all rows), and for open and close a fixed `shift`,
    the count of values, and the sums s1 to s4 of the powers of (value - shift).

    Such sums add up over batches. The shift is the history's mean, so that they stay small and lose no digits."""

    def sums(p: str) -> list:
        value = f"{p}_return"
        m = M.aggregate(value)
        return [
            m.mean.alias(f"{p}_shift"),
            m.n.alias(f"{p}_n"),
            F.lit(0.0).alias(f"{p}_s1"),
            m.m2.alias(f"{p}_s2"),
            F.when(m.m2 == 0, 0.0).otherwise(F.skewness(value) * F.pow(m.m2, F.lit(1.5)) / F.sqrt(m.n)).alias(f"{p}_s3"),
            F.when(m.m2 == 0, 0.0).otherwise((F.kurtosis(value) + 3) * m.m2 * m.m2 / m.n).alias(f"{p}_s4"),
        ]

    return history.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), *sums("open"), *sums("close"))


def running_shape(state: DataFrame, live: DataFrame, bucket_seconds: int = 86_400) -> tuple[DataFrame, DataFrame]:
    """Skewness and excess kurtosis per symbol after each live window return, over what `state` holds plus the returns
    up to that one (symbol, window_end, n, skewness_open, skewness_close, kurtosis_open, kurtosis_close), and the
    state after all of them. Both are NULL without values and where all values are equal.

    As in `running_from_state`, sums run within (symbol, day) and each day starts from the total of the days before."""
    sides = ("open", "close")
    firsts = live.groupBy("symbol").agg(
        *[F.min_by(f"{p}_return", F.when(F.col(f"{p}_return").isNotNull(), F.col("window_end"))).alias(f"_first_{p}") for p in sides]
    )
    # A symbol without history takes its first return as the shift.
    shifts = firsts.join(state, "symbol", "left").select(
        "symbol",
        F.coalesce("n", F.lit(0)).alias("n"),
        *[F.coalesce(f"{p}_shift", f"_first_{p}").alias(f"{p}_shift") for p in sides],
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in SHAPE_COLUMNS[2:] if not c.endswith("shift")],
    )
    parts = ["n", *[c for c in SHAPE_COLUMNS[2:] if not c.endswith("shift")]]
    powers = live.join(shifts.select("symbol", *[f"{p}_shift" for p in sides]), "symbol")
    added = [F.lit(1).alias("n")]
    for p in sides:
        off = F.col(f"{p}_return") - F.col(f"{p}_shift")
        added.append(off.isNotNull().cast("int").alias(f"{p}_n"))
        added += [F.coalesce(F.pow(off, F.lit(k)), F.lit(0.0)).alias(f"{p}_s{k}") for k in (1, 2, 3, 4)]
    rows = powers.select("symbol", "window_end", time_bucket("window_end", bucket_seconds).alias("_seg"), *added)

    totals = rows.groupBy("symbol", "_seg").agg(*[F.sum(c).alias(c) for c in parts])
    before = Window.partitionBy("symbol").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("symbol", "_seg", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in parts])
    start = earlier.join(shifts, "symbol").select("symbol", "_seg", *[(F.col(f"_before_{c}") + F.col(c)).alias(f"_before_{c}") for c in parts])
    within = Window.partitionBy("symbol", "_seg").orderBy("window_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.select("symbol", "_seg", "window_end", *[F.sum(c).over(within).alias(c) for c in parts])
    sums = sums.join(start, ["symbol", "_seg"]).select(
        "symbol", "window_end", *[(F.col(c) + F.col(f"_before_{c}")).alias(c) for c in parts]
    )

    def shape(p: str) -> tuple:
        n = safe_divisor(F.col(f"{p}_n"))
        a, b, c, d = (F.col(f"{p}_s{k}") / n for k in (1, 2, 3, 4))
        m2 = b - a * a
        m2 = F.when(m2 > 0, m2)
        m3, m4 = c - 3 * a * b + 2 * a * a * a, d - 4 * a * c + 6 * a * a * b - 3 * a * a * a * a
        return (m3 / F.pow(m2, F.lit(1.5))).alias(f"skewness_{p}"), (m4 / (m2 * m2) - 3).alias(f"kurtosis_{p}")

    (skew_open, kurt_open), (skew_close, kurt_close) = map(shape, sides)
    out = sums.select("symbol", "window_end", F.col("n").cast("long").alias("n"), skew_open, skew_close, kurt_open, kurt_close)

    gained = totals.groupBy("symbol").agg(*[F.sum(c).alias(f"_more_{c}") for c in parts])
    untouched = state.select(*SHAPE_COLUMNS).join(gained.select("symbol"), "symbol", "left_anti")
    after = shifts.join(gained, "symbol").select(
        *[(F.col(c) + F.col(f"_more_{c}")).alias(c) if c in parts else F.col(c) for c in SHAPE_COLUMNS]
    )
    return out, untouched.unionByName(after)
