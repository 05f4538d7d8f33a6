"""Corrections and the rolled history: what they change, and that they leave everything else alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickstats import operators as ops
from tickstats.plans import batch
from tickstats.schemas import BAR_SCHEMA
from tickstats.sinks import points as P
from tickstats.sinks import publish_points, published_points, write_history_day
from tickstats.sources import (
    decoded_messages,
    read_bar_messages,
    read_late_messages,
    read_message_stream,
    read_rolled_history,
)
from tickstats.streaming import jobs as J

T0 = dt.datetime(2026, 3, 6, 14, 30, 0)


def bar(bar_id, second, price, arrived=0):
    """A made-up bar, `arrived` minutes after its time."""
    ts = T0 + dt.timedelta(seconds=second)
    return bar_id, "A B", ts, *[float(price)] * 4, 1.0, None, ts + dt.timedelta(minutes=arrived)


def test_restated_returns_of_single_windows(spark):
    rows = [bar(1, 0, 10), bar(2, 4, 11), bar(3, 8, 12, 60), bar(3, 8, 12, 60), bar(4, 31, 5, 60), bar(5, 32, 6), bar(6, 61, 7), bar(7, 62, 7)]
    found = ops.restated_returns(spark.createDataFrame(rows, BAR_SCHEMA)).collect()
    seconds = lambda t: int((t - T0).total_seconds())
    assert sorted((seconds(r.window_start), r.n_ticks, r.late_ticks, round(r.open_return, 9), r.old_open_return and round(r.old_open_return, 9)) for r in found) == [
        (0, 3, 1, 0.2, 0.1),
        (20, 2, 1, 0.2, None),
        (30, 2, 1, 0.2, None),
    ]


def test_restated_returns_equal_two_whole_runs(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        bars = batch.bars(spark, f"{data_dir}/{scale}")
        restated = {(r.symbol, r.window_start): r for r in ops.restated_returns(bars).collect()}
        whole = {(r.symbol, r.window_start): r for r in ops.window_returns(bars).collect()}
        assert restated
        for key, row in restated.items():
            columns = ["window_end", "n_ticks", "open_return", "high_return", "low_return", "close_return", "volume"]
            assert [row[c] for c in columns] == [whole[key][c] for c in columns]
        # Brute force: a bar is late for each of its windows on its own.
        late, seen = {}, set()
        for r in bars.collect():
            if r.bar_id in seen:
                continue
            seen.add(r.bar_id)
            for back in (0, 10):
                start = r.ts - dt.timedelta(seconds=r.ts.second % 10 + back, microseconds=r.ts.microsecond)
                end = start + dt.timedelta(seconds=15)
                if r.ts < end and r.ingested_at > end + dt.timedelta(minutes=30):
                    late[r.symbol, start] = late.get((r.symbol, start), 0) + 1
        assert {key: row.late_ticks for key, row in restated.items()} == {key: n for key, n in late.items() if key in whole}


def test_corrected_points_replace_only_their_own(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    bars = batch.bars(spark, base)
    in_time = bars.filter(F.col("ingested_at") <= F.col("ts") + F.expr("interval 30 minutes"))
    publish_points(P.return_points(ops.window_returns(in_time)), f"{scratch}/points")
    before = {(r.measurement, r.time): r.fields for r in published_points(spark, f"{scratch}/points").collect()}
    restated = batch.restate_returns(spark, base, published=f"{scratch}/points")
    batch.restate_returns(spark, base, published=f"{scratch}/points")  # a rerun adds nothing
    after = published_points(spark, f"{scratch}/points").collect()
    touched = {(f"time_series{r.symbol}", r.window_end) for r in restated.collect()}
    assert len(after) == len({(r.measurement, r.time) for r in after})
    now = {(r.measurement, r.time): r.fields for r in after}
    expected = {(r.measurement, r.time): r.fields for r in P.return_points(ops.window_returns(bars)).collect()}
    assert now == expected != before
    assert {key for key in now if now[key] != before.get(key)} <= touched


def test_live_job_goes_on_from_corrected_statistics(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    messages, history = read_bar_messages(spark, base), batch.clean_history(spark, base)

    def run(part):
        messages.filter(part).write.mode("append").parquet(f"{scratch}/landing")
        feed = read_message_stream(spark, f"{scratch}/landing", file_glob="*.parquet")
        with J.state_partitions(spark, 4):
            J.run_until_drained(J.start_running_stats(feed, history, f"{scratch}/out", f"{scratch}/ck", {"availableNow": True}))
        return J.read_batches(spark, f"{scratch}/out/stats")

    until = F.col("publish_time") < F.lit(dt.datetime(2026, 3, 6, 19, 0, 0))
    closed = run(until).agg(F.max("window_end")).first()[0]
    for _ in range(2):  # a rerun counts nothing twice
        restated = batch.restate_stats(spark, base, f"{scratch}/points", f"{scratch}/out/store", closed)
    points = published_points(spark, f"{scratch}/points")
    assert points.count() == restated.count() == points.select("measurement", "time").distinct().count() > 0

    later = {(r.symbol, r.window_end): r for r in run(~until).filter(F.col("window_end") > F.lit(closed)).collect()}
    everything = decoded_messages(messages.union(read_late_messages(spark, base)))
    expected = ops.running_stats(history, ops.window_returns(ops.parse_ticks(everything)))
    expected = {(r.symbol, r.window_end): r for r in expected.collect()}
    touched = {r.symbol for r in restated.select("symbol").distinct().collect()}
    assert touched & {symbol for symbol, _ in later}
    for key, row in later.items():
        assert tuple(row)[2:] == pytest.approx(tuple(expected[key])[2:], rel=1e-6, abs=1e-9)


def test_history_reads_back_exactly(spark, scratch):
    symbols = ["A", "a", "A B", "a/b", "..", "*", "%41", "x=y:z", 'q"uo,te', "\\", "日本", " ", "007", "line\nend", "__HIVE_DEFAULT_PARTITION__"]
    numbers = [0.1, -1 / 3, 5e-324, 1.7976931348623157e308, 0.0, 12345678.9]
    rows = [(s, n, -n) for s in symbols for n in numbers] + [("A", 0.1, -0.1)]
    schema = "symbol string, open_return double, close_return double"
    write_history_day(spark.createDataFrame(rows, schema), f"{scratch}/history", "2026-03-05")
    for _ in range(2):
        write_history_day(spark.createDataFrame([("A", 1.0, 2.0)], schema), f"{scratch}/history", "2026-03-06")
    assert sorted(map(tuple, read_rolled_history(spark, f"{scratch}/history").collect())) == sorted([*rows, ("A", 1.0, 2.0)])
    head = spark.read.text(f"{scratch}/history/day=2026-03-06/*/*.csv").first().value
    assert head == "open_return,close_return"


def test_rolled_history_holds_the_feeds_returns_once(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    columns = ["symbol", "open_return", "close_return"]
    history = batch.clean_history(spark, base).select(columns)
    ticks = batch.parse_ticks(spark, base)
    expected = history.union(ops.derive_history(ops.tick_returns(ticks)).select(columns)).collect()
    for _ in range(2):
        rolled = batch.roll_history(spark, base, folder=f"{scratch}/history")
        assert sorted(rolled.collect()) == sorted(expected)
    assert len(expected) == history.count() + ticks.count() - ticks.select("symbol").distinct().count()
