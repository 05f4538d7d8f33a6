"""Streaming jobs equal their batch counterparts, however the feed is cut
into files and runs, and a restart neither loses nor repeats anything."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickstats import operators as ops
from tickstats.schemas import MESSAGE_SCHEMA
from tickstats.sources import decoded_messages, read_message_stream
from tickstats.streaming import jobs as J
from tickstats.streaming.state import MomentStore

DRAIN = {"availableNow": True}
T0 = dt.datetime(2026, 3, 6, 14, 30, 0)


def feed_rows():
    """A made-up feed: two symbols, a bar every few seconds for ten minutes,
    a few bad messages and redelivered copies."""
    rows = []
    mid = 1
    for i in range(120):
        for sym, base in (("AAA", 100.0), ("BB B", 20.0)):
            t = T0 + dt.timedelta(seconds=5 * i + (1 if sym == "AAA" else 3))
            price = base * (1 + 0.001 * ((i * 7) % 11 - 5))
            payload = {
                "symbol": sym,
                "timestamp": t.strftime("%Y-%m-%d %H:%M:%S"),
                "open": f"{price:.4f}",
                "high": f"{price * 1.001:.4f}",
                "low": f"{price * 0.999:.4f}",
                "close": f"{price * 1.0005:.4f}",
                "volume": str(10 + i),
            }
            rows.append((mid, t + dt.timedelta(milliseconds=300), json.dumps(payload).encode()))
            mid += 1
    rows.append((mid, T0 + dt.timedelta(seconds=100), b'{"symbol":"AAA",'))
    rows.append((mid + 1, T0 + dt.timedelta(seconds=200), b'{"symbol":"AAA","open":"abc","timestamp":"2026-03-06 14:33:00"}'))
    copies = [rows[10], rows[50], rows[-1]]
    return rows, copies


def land(spark, folder, rows):
    spark.createDataFrame([(m, p, bytearray(d)) for m, p, d in rows], MESSAGE_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(folder)


def land_in_chunks(spark, folder, rows, copies, chunks=3):
    ordered = sorted(rows, key=lambda r: r[1])
    size = -(-len(ordered) // chunks)
    parts = [ordered[i : i + size] for i in range(0, len(ordered), size)]
    parts[-1] = parts[-1] + copies
    for part in parts:
        land(spark, folder, part)


def batch_messages(spark, rows, copies):
    df = spark.createDataFrame([(m, p, bytearray(d)) for m, p, d in rows + copies], MESSAGE_SCHEMA)
    return decoded_messages(df)


def stream(spark, folder):
    return read_message_stream(spark, folder, file_glob="*.parquet", max_files_per_trigger=1)


def test_window_returns_stream_equals_batch_for_closed_windows(spark, scratch):
    rows, copies = feed_rows()
    land_in_chunks(spark, f"{scratch}/landing", rows, copies)
    q = J.start_window_returns(stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ck", DRAIN, watermark="30 seconds")
    J.run_until_drained(q)
    streamed = spark.read.parquet(f"{scratch}/out")

    ticks = ops.parse_ticks(batch_messages(spark, rows, copies))
    final_watermark = ticks.agg(F.max("ts")).first()[0] - dt.timedelta(seconds=30)
    expected = ops.window_returns(ticks).filter(F.col("window_end") <= F.lit(final_watermark))
    cols = ["symbol", "window_start", "n_ticks", "open_return", "close_return", "volume"]
    assert expected.count() > 0
    assert sorted(streamed.select(cols).collect()) == sorted(expected.select(cols).collect())


def test_ingest_equals_batch_parse_and_rejects(spark, scratch):
    rows, copies = feed_rows()
    land_in_chunks(spark, f"{scratch}/landing", rows, copies, chunks=4)
    q = J.ingest_ticks(stream(spark, f"{scratch}/landing"), f"{scratch}/ticks", f"{scratch}/bad", f"{scratch}/ck", DRAIN)
    J.run_until_drained(q)
    ticks = J.read_batches(spark, f"{scratch}/ticks")
    bad = J.read_batches(spark, f"{scratch}/bad")
    messages = batch_messages(spark, rows, copies)
    assert sorted(ticks.collect()) == sorted(ops.parse_ticks(messages).select(*ticks.columns).collect())
    assert sorted(bad.collect()) == sorted(ops.rejected_messages(messages).select(*bad.columns).collect())
    assert ticks.count() == 240 and bad.count() == 2


def test_running_stats_restart_equals_one_run(spark, scratch):
    rows, copies = feed_rows()
    history = spark.createDataFrame(
        [("AAA", 0.001, -0.002), ("AAA", 0.003, 0.0), ("ZZZ", 0.5, 0.5)],
        "symbol string, open_return double, close_return double",
    )
    ordered = sorted(rows, key=lambda r: r[1])

    one = f"{scratch}/one"
    land_in_chunks(spark, f"{one}/landing", ordered, copies, chunks=4)
    q = J.start_running_stats(stream(spark, f"{one}/landing"), history, f"{one}/out", f"{one}/ck", DRAIN, watermark="30 seconds")
    J.run_until_drained(q)

    two = f"{scratch}/two"
    half = len(ordered) // 2
    land_in_chunks(spark, f"{two}/landing", ordered[:half], [], chunks=2)
    q = J.start_running_stats(stream(spark, f"{two}/landing"), history, f"{two}/out", f"{two}/ck", DRAIN, watermark="30 seconds")
    J.run_until_drained(q)
    land_in_chunks(spark, f"{two}/landing", ordered[half:], copies, chunks=2)
    q = J.start_running_stats(stream(spark, f"{two}/landing"), history, f"{two}/out", f"{two}/ck", DRAIN, watermark="30 seconds")
    J.run_until_drained(q)

    a = J.read_batches(spark, f"{one}/out/stats")
    b = J.read_batches(spark, f"{two}/out/stats")
    assert a.count() > 0
    assert a.count() == b.count() == b.select("symbol", "window_end").distinct().count()
    key = ["symbol", "window_end"]
    for ra, rb in zip(a.orderBy(key).collect(), b.orderBy(key).collect()):
        assert (ra.symbol, ra.window_end, ra.n) == (rb.symbol, rb.window_end, rb.n)
        for c in ("avg_open_return", "std_open_return", "volatility_close"):
            assert (ra[c] is None and rb[c] is None) or ra[c] == pytest.approx(rb[c], rel=1e-9, abs=1e-12)

    # The streamed statistics equal the batch ones for the windows emitted.
    ticks = ops.parse_ticks(batch_messages(spark, rows, copies))
    live = ops.window_returns(ticks).join(a.select("symbol", "window_end"), ["symbol", "window_end"])
    expected = ops.running_stats(history, live)
    exp = {(r.symbol, r.window_end): r for r in expected.collect()}
    for r in a.collect():
        e = exp[(r.symbol, r.window_end)]
        assert r.n == e.n and r.avg_close_return == pytest.approx(e.avg_close_return, rel=1e-9)

    # History was reduced once, into the seed version, and versions were written per batch.
    store = MomentStore(spark, f"{two}/out/store")
    assert store.has_version(-1) and store.latest_below(10**9) > 0


def test_replayed_batch_rewrites_the_same_state(spark, scratch):
    store = MomentStore(spark, f"{scratch}/store")
    history = spark.createDataFrame([("A", 0.1, 0.2), ("B", 0.3, None)], "symbol string, open_return double, close_return double")
    store.seed(history)
    batch = spark.createDataFrame([("A", 0.5, 0.5), ("C", 1.0, 2.0)], "symbol string, open_return double, close_return double")
    first = sorted(store.upsert(0, batch).collect())
    again = sorted(MomentStore(spark, f"{scratch}/store").upsert(0, batch).collect())
    assert first == again
    state = {r.symbol: r for r in first}
    assert (state["A"].n, state["B"].n, state["C"].n) == (2, 1, 1)
    assert state["B"].close_n == 0 and state["B"].close_mean is None and state["B"].close_m2 == 0.0


def test_late_ticks_are_reported_per_window(spark, scratch):
    # Made-up feed: steady ticks, then one whose payload time is an hour
    # behind everything published before it.
    def msg(mid, t, publish):
        payload = {"symbol": "AAA", "timestamp": t.strftime("%Y-%m-%d %H:%M:%S"), "open": "1", "close": "1"}
        return (mid, publish, json.dumps(payload).encode())

    early = [msg(i, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i)) for i in range(1, 90, 10)]
    dropped = msg(100, T0 + dt.timedelta(minutes=5, seconds=2), T0 + dt.timedelta(minutes=95))
    kept = msg(101, T0 + dt.timedelta(minutes=60, seconds=2), T0 + dt.timedelta(minutes=95))
    between, newest = (msg(100 + i, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i)) for i in (91, 200))
    # Spark judges lateness by the watermark of the batch before the last.
    for part in (early, [between], [dropped, kept], [newest]):
        land(spark, f"{scratch}/landing", part)
    feed = stream(spark, f"{scratch}/landing")
    J.run_until_drained(J.start_window_returns(feed, f"{scratch}/out", f"{scratch}/ck", DRAIN, min_ticks=1))
    messages = batch_messages(spark, [*early, between, dropped, kept, newest], [])
    rows = J.late_ticks(messages, spark.read.parquet(f"{scratch}/out")).collect()
    assert sorted((r.window_start, r.landed, r.used, r.late) for r in rows) == [
        (T0 + dt.timedelta(minutes=4, seconds=50), 1, 0, 1),
        (T0 + dt.timedelta(minutes=5), 1, 0, 1),
    ]


def test_messages_delivered_hours_late_count_once(spark, scratch):
    # Made-up feed: a valid and a bad message published three hours before the
    # newest one seen, each delivered again later.
    def msg(mid, minutes, data=None):
        t = T0 + dt.timedelta(minutes=minutes)
        return mid, t, (data or json.dumps({"symbol": "AAA", "timestamp": f"{t:%Y-%m-%d %H:%M:%S}"})).encode()

    late = [msg(2, 0), msg(3, 0, "{}")]
    for part in ([msg(1, 180)], late, [*late, msg(1, 180), msg(4, 181)]):
        land(spark, f"{scratch}/landing", part)
    feed = stream(spark, f"{scratch}/landing")
    J.run_until_drained(
        J.ingest_ticks(feed, f"{scratch}/ticks", f"{scratch}/rejects", f"{scratch}/ck1", DRAIN),
        J.quarantine_rejects(feed, f"{scratch}/quarantine", f"{scratch}/ck2", DRAIN),
        J.start_tick_points(feed, f"{scratch}/points", f"{scratch}/ck3", DRAIN),
    )
    ids = lambda folder: sorted(r.message_id for r in J.read_batches(spark, f"{scratch}/{folder}").collect())
    assert ids("ticks") == [1, 2, 4]
    assert ids("rejects") == ids("quarantine") == [3]
    assert J.read_batches(spark, f"{scratch}/points/points").count() == 3


def test_a_replayed_batch_gives_the_same_messages(spark, scratch):
    batch = spark.createDataFrame([(1, T0), (2, T0)], "message_id long, publish_time timestamp")
    for number, expected in ((0, 2), (0, 2), (1, 0), (0, 2)):
        assert J.first_deliveries(batch, number, scratch).count() == expected


def test_equal_returns_have_no_spread(spark, scratch):
    # Another number of windows every day, so that averages of the days round differently.
    history = spark.createDataFrame([("A", 0.1, 0.1)] * 3, "symbol string, open_return double, close_return double")
    ends = [T0 + dt.timedelta(days=day, seconds=15 * i) for day, count in enumerate((3, 2, 7, 1, 6)) for i in range(count)]
    schema = "symbol string, window_end timestamp, open_return double, close_return double"
    live = spark.createDataFrame([(symbol, end, 0.1, 0.1) for end in ends for symbol in ("A", "B")], schema)
    rows = ops.running_stats(history, live).collect()
    store = MomentStore(spark, f"{scratch}/store")
    store.seed(history)
    for number in range(5):  # and as a stream computes them, a day per batch
        part = live.filter(F.dayofyear("window_end") == F.dayofyear(F.lit(T0)) + number)
        rows += ops.running_from_state(store.state_before(number), part).collect()
        store.upsert(number, part)
    assert len(rows) == 4 * len(ends)
    alone = {("B", ends[0])}
    for row in rows:
        assert (row.std_open_return, row.volatility_open) == (None if (row.symbol, row.window_end) in alone else 0.0, None)
    assert ops.latest_stats(history, live).select("std_close_return", "volatility_close").distinct().collect() == [(0.0, None)]


def test_preview_prints_batches(spark, scratch):
    land(spark, f"{scratch}/landing", feed_rows()[0][:5])
    query = J.preview(stream(spark, f"{scratch}/landing"), trigger=DRAIN)
    J.run_until_drained(query)
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 5


def test_pipeline_starts_every_output(spark, scratch):
    rows, copies = feed_rows()
    land_in_chunks(spark, f"{scratch}/landing", rows, copies, chunks=2)
    history = spark.createDataFrame([("AAA", 0.001, -0.002)], "symbol string, open_return double, close_return double")
    queries = J.start_pipeline(stream(spark, f"{scratch}/landing"), history, f"{scratch}/live", DRAIN, watermark="30 seconds")
    J.run_until_drained(*queries)
    assert spark.read.parquet(f"{scratch}/live/quarantine").count() == 2
    returns = J.read_batches(spark, f"{scratch}/live/returns/points")
    stats = J.read_batches(spark, f"{scratch}/live/stats/points")
    assert returns.count() == stats.count() > 0
    lines = spark.read.text(f"{scratch}/live/stats/lines")
    assert lines.count() == stats.count()
    assert lines.filter(F.col("value").startswith("AAA_HISTORICAL,tag=return ")).count() > 0
