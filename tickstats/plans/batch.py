"""Batch jobs over the stored tables of a feed.

Each job takes a SparkSession and the folder holding the tables
(`price_bars`, `bar_messages`, `late_messages`, `history_lines`, each `<name>.parquet`) and
returns a DataFrame; nothing is collected to the driver.  The jobs are thin
compositions of the operators, so the same transforms serve batch backfills
and the streaming jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats import operators as ops
from tickstats.functions.columns import utc_date
from tickstats.session import checkpoint_root, new_run_dir, path_exists, written_once
from tickstats.sinks import points as P
from tickstats.sinks import publish_points, write_history_day
from tickstats.sources import (
    decoded_messages,
    read_bar_messages,
    read_history_lines,
    read_late_messages,
    read_price_bars,
    read_rolled_history,
)
from tickstats.streaming.state import MomentStore

# ---------------------------------------------------------------- messages


def messages(spark: SparkSession, base: str) -> DataFrame:
    """Stored messages with decoded payloads."""
    return decoded_messages(read_bar_messages(spark, base))


def parse_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Typed ticks, one per valid message_id."""
    return ops.parse_ticks(messages(spark, base))


def rejected_messages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct messages that cannot become ticks, with the first reason."""
    return ops.rejected_messages(messages(spark, base))


def reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages per reason."""
    return ops.reject_counts(ops.rejected_messages(messages(spark, base)))


def tick_points(spark: SparkSession, base: str) -> DataFrame:
    """Every valid tick as a raw time-series point tagged `tick`."""
    return P.tick_points(parse_ticks(spark, base))


def message_window_returns(spark: SparkSession, base: str) -> DataFrame:
    """Sliding-window returns straight from stored messages, by payload time."""
    return ops.window_returns(parse_ticks(spark, base))


def arrival_time_returns(spark: SparkSession, base: str) -> DataFrame:
    """Sliding-window returns by message arrival (publish) time."""
    return ops.window_returns(ops.arrival_ticks(messages(spark, base)))


# ---------------------------------------------------------------- history


def history_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_history_lines(spark, base)


def history_scan(spark: SparkSession, base: str) -> DataFrame:
    """History rows whose field count matches their file's header."""
    return ops.history_scan(history_lines(spark, base))


def clean_history(spark: SparkSession, base: str) -> DataFrame:
    """Numeric open and close returns of the history files."""
    return ops.clean_history(history_scan(spark, base))


def history_rejects(spark: SparkSession, base: str) -> DataFrame:
    """History data lines that cleaning drops, with the reason."""
    return ops.history_rejects(history_lines(spark, base))


def history_seed(spark: SparkSession, base: str) -> DataFrame:
    """Per-symbol moments of cleaned history."""
    return ops.history_seed(clean_history(spark, base))


def newest_first(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, the 100 newest indexed history rows, newest first."""
    return ops.newest_first(history_lines(spark, base), k=100)


def return_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-symbol statistics of cleaned history."""
    return ops.return_stats(clean_history(spark, base), "symbol")


def return_shape(spark: SparkSession, base: str) -> DataFrame:
    """Per-symbol skewness and excess kurtosis of cleaned history."""
    return ops.return_shape(clean_history(spark, base))


# ---------------------------------------------------------------- bars


def bars(spark: SparkSession, base: str) -> DataFrame:
    return read_price_bars(spark, base)


def feed_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and UTC day, what the bar feed delivered and its defects."""
    return ops.feed_quality(bars(spark, base))


def bar_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, quiet stretches of more than five minutes between bars."""
    return ops.bar_gaps(bars(spark, base))


def rollup_bars(spark: SparkSession, base: str) -> DataFrame:
    """Minute, hour and day bars per symbol."""
    return ops.rollup_bars(bars(spark, base))


def market_beta(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, how its daily returns move with the mean of all symbols."""
    return ops.market_beta(bars(spark, base))


def tick_returns(spark: SparkSession, base: str) -> DataFrame:
    """Bar-to-bar returns per symbol."""
    return ops.tick_returns(bars(spark, base))


def derive_history(spark: SparkSession, base: str) -> DataFrame:
    """A history table derived from raw bars."""
    return ops.derive_history(ops.tick_returns(bars(spark, base)))


def daily_return_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and UTC day, statistics of bar-to-bar returns."""
    return ops.daily_return_stats(ops.tick_returns(bars(spark, base)))


def window_returns(spark: SparkSession, base: str) -> DataFrame:
    """First-to-last returns per symbol over 15 s windows sliding by 10 s."""
    return ops.window_returns(bars(spark, base))


def tumbling_returns(spark: SparkSession, base: str) -> DataFrame:
    """First-to-last returns per symbol over 15 s tumbling windows."""
    return ops.tumbling_returns(bars(spark, base))


def window_fold(spark: SparkSession, base: str) -> DataFrame:
    """The literal order-dependent fold of bars per sliding window."""
    return ops.window_fold(bars(spark, base))


def rewindow_returns(spark: SparkSession, base: str) -> DataFrame:
    """Window returns assigned to the second-level 15 s sliding windows."""
    return ops.rewindow_returns(ops.window_returns(bars(spark, base)))


def return_points(spark: SparkSession, base: str) -> DataFrame:
    """Window returns shaped as time-series points."""
    return P.return_points(ops.window_returns(bars(spark, base)))


# ---------------------------------------------------------------- history + live


def live_returns(spark: SparkSession, base: str) -> DataFrame:
    """Window returns of the stored bars, materialised once in the shared
    checkpoint folder.  The running statistics read them twice (running
    moments within segments, and segment totals), so cutting the lineage
    here saves a second scan and shuffle of the bars."""
    return ops.window_returns(bars(spark, base)).checkpoint()


def history_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, history files, kept lines, rejects by reason and live
    window returns."""
    return ops.history_coverage(history_lines(spark, base), ops.window_returns(bars(spark, base)))


def union_history(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned history followed by live window returns, duplicates kept."""
    return ops.union_history(clean_history(spark, base), ops.window_returns(bars(spark, base)))


def return_stats_global(spark: SparkSession, base: str) -> DataFrame:
    """One statistics record over all history and live returns together."""
    return ops.return_stats(union_history(spark, base), by=None)


def running_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, statistics after each live window over history plus
    every live return so far."""
    return ops.running_stats(clean_history(spark, base), live_returns(spark, base))


def latest_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, statistics over all history and all live returns."""
    return ops.latest_stats(clean_history(spark, base), ops.window_returns(bars(spark, base)))


def stats_points(spark: SparkSession, base: str) -> DataFrame:
    """Running statistics shaped as time-series points."""
    return P.stats_points(running_stats(spark, base))


def export_points(spark: SparkSession, base: str, out: str | None = None, send=None) -> DataFrame:
    """Backfill export: return and statistics points as line protocol.

    Lines are written as text files to `out` (by default one fixed folder
    below the checkpoint root), replacing an earlier run's files, and handed to
    `send` in batches of at most 1,000 per partition (by default, each becomes a file in a spool folder of this run).
    Returns the written lines.
    """
    live = live_returns(spark, base)
    stats = ops.running_stats(clean_history(spark, base), live)
    points = P.return_points(live).unionByName(P.stats_points(stats))
    lines = P.line_protocol(points, P.POINT_FIELD_KEYS, P.POINT_TAG_KEYS)
    target = out or f"{checkpoint_root(spark)}/tickstats/export_points/lines"
    P.write_lines(lines, target)
    written = spark.read.text(target).select(F.col("value").alias("line"))
    P.send_lines(written, send or P.spool_sender(f"{new_run_dir(spark, 'export_points')}/spool"))
    return written


def upsert_stats_state(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Seed the per-symbol moment state from history, merge the window
    returns of the stored feed messages into it as one batch, and return
    the resulting state version."""
    store = MomentStore(spark, folder or new_run_dir(spark, "upsert_stats_state"))
    store.seed(clean_history(spark, base))
    return store.upsert(0, message_window_returns(spark, base))


def restate_returns(spark: SparkSession, base: str, published: str | None = None, version: int = 1) -> DataFrame:
    """Window returns that late bars change, recomputed.  Their points are added to `published` (a folder of
    `publish_points`; by default one of this run) as correction `version`, so they replace those published before."""
    folder = new_run_dir(spark, "restate_returns")
    restated = written_once(spark, f"{folder}/returns", lambda: ops.restated_returns(bars(spark, base)))
    publish_points(P.return_points(restated), published or f"{folder}/points", version)
    return restated


def restate_stats(
    spark: SparkSession,
    base: str,
    published: str | None = None,
    store: str | None = None,
    closed: dt.datetime | None = None,
    version: int = 1,
) -> DataFrame:
    """After an outage: running statistics with the messages that arrived hours late (`late_messages`), from the first window on that
    they touch.  Messages that `bar_messages` holds as well were counted before and add nothing.

    The corrected points are added to `published` (a folder of `publish_points`) as correction `version`, so they replace those
    published before.  The state in `store` (that of the live statistics job, which must be stopped) is corrected too.  `closed` is the end of the last window
    that job has counted: it will count later windows itself.  Without it, all windows are taken as counted.  By default
    both folders are new ones of this run, the store starting from the history."""
    folder = new_run_dir(spark, "restate_stats")
    known = read_bar_messages(spark, base)
    backlog = read_late_messages(spark, base).join(known.select("message_id"), "message_id", "left_anti")
    late = written_once(spark, f"{folder}/late", lambda: ops.parse_ticks(decoded_messages(backlog)))

    def returns() -> DataFrame:
        # Only symbols with late ticks change.
        counted = ops.parse_ticks(decoded_messages(known)).join(late.select("symbol").distinct(), "symbol", "left_semi")
        return ops.window_returns(counted.unionByName(late))

    live, history = written_once(spark, f"{folder}/returns", returns), clean_history(spark, base)
    restated = written_once(spark, f"{folder}/stats", lambda: ops.restated_stats(history, live, late))
    publish_points(P.stats_points(restated), published or f"{folder}/points", version)
    moments = MomentStore(spark, store or f"{folder}/store")
    moments.seed(history)
    moments.restate(history, live if closed is None else live.filter(F.col("window_end") <= F.lit(closed)))
    return restated


def risk_report(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, likely losses by its past returns and the deepest price fall in the stored bars."""
    return ops.risk_report(clean_history(spark, base), bars(spark, base))


def return_correlations(spark: SparkSession, base: str) -> DataFrame:
    """For every pair of symbols, how closely their five-minute returns move together."""
    return ops.return_correlations(bars(spark, base))


def roll_history(spark: SparkSession, base: str, folder: str | None = None, day: str | None = None) -> DataFrame:
    """End of day: adds the bar-to-bar returns of the feed's ticks to the history files in `folder`, and returns the
    history as read back from them.

    A new folder starts with the cleaned history.  `day` labels the feed's day (by default, the date of its
    last message); running it again replaces that day's returns."""
    folder = folder or new_run_dir(spark, "roll_history")
    if not path_exists(spark, f"{folder}/day=before/_SUCCESS"):
        write_history_day(clean_history(spark, base), folder, "before")
    if day is None:
        day = str(read_bar_messages(spark, base).agg(F.max(utc_date("publish_time"))).first()[0])
    write_history_day(ops.derive_history(ops.tick_returns(parse_ticks(spark, base))), folder, day)
    return read_rolled_history(spark, folder)
