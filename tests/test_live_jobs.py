"""Live jobs that keep something between batches: fed in several runs, they give what one batch job gives."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tests.test_streaming import DRAIN, T0, batch_messages, feed_rows, land, stream
from tickstats import operators as ops
from tickstats.sinks import spool_sender
from tickstats.sources import decoded_messages, queue_messages, read_message_queue
from tickstats.streaming import jobs as J

HISTORY = [("AAA", 0.001, -0.002), ("AAA", 0.003, 0.0), ("AAA", -0.001, 0.002), ("ZZZ", 0.5, 0.5)]
WATERMARK = "30 seconds"


@pytest.fixture()
def history(spark):
    return spark.createDataFrame(HISTORY, "symbol string, open_return double, close_return double")


def in_runs(spark, folder, start, runs=3):
    """Runs a job several times on one checkpoint, with more of the made-up feed before each run."""
    rows, copies = feed_rows()
    rows = sorted(rows, key=lambda row: row[1])
    size = -(-len(rows) // runs)
    for number in range(runs):
        part = rows[number * size : (number + 1) * size] + (copies if number == runs - 1 else [])
        land(spark, f"{folder}/landing", part)
        J.run_until_drained(*start(stream(spark, f"{folder}/landing")))
    return ops.parse_ticks(batch_messages(spark, rows, copies))


def closed(ticks):
    end = ticks.agg(F.max("ts")).first()[0] - dt.timedelta(seconds=30)
    return ops.window_returns(ticks).filter(F.col("window_end") <= F.lit(end))


def test_alerts_are_raised_once(spark, scratch, history):
    start = lambda feed: [J.start_return_alerts(feed, history, f"{scratch}/out", f"{scratch}/ck", DRAIN, limit=1.0, watermark=WATERMARK)]
    ticks = in_runs(spark, scratch, start)
    alerts = spark.read.parquet(f"{scratch}/out/alerts").collect()
    opens, closes = ([row[i] for row in HISTORY if row[0] == "AAA"] for i in (1, 2))
    deviation = lambda xs: math.sqrt(sum((x - sum(xs) / len(xs)) ** 2 for x in xs) / (len(xs) - 1))
    score = lambda x, xs: (x - sum(xs) / len(xs)) / deviation(xs)
    expected = {
        (r.window_start, round(score(r.open_return, opens), 6), round(score(r.close_return, closes), 6))
        for r in closed(ticks).filter("symbol = 'AAA'").collect()
        if abs(score(r.open_return, opens)) > 1 or abs(score(r.close_return, closes)) > 1
    }
    assert {r.symbol for r in alerts} == {"AAA"}
    assert len(alerts) == len(expected) > 3
    assert {(r.window_start, round(r.open_score, 6), round(r.close_score, 6)) for r in alerts} == expected


def test_history_without_spread_raises_no_alert(spark):
    schema = "symbol string, window_start timestamp, window_end timestamp, open_return double, close_return double"
    returns = spark.createDataFrame([("A", T0, T0, 9.0, None), ("B", T0, T0, 9.0, 9.0)], schema)
    history = spark.createDataFrame([("A", 0.1, 0.1)] * 7 + [("A", 0.1, 0.2)], "symbol string, open_return double, close_return double")
    assert ops.return_alerts(returns, ops.return_stats(history)).count() == 0


def moments(values):
    n, mean = len(values), sum(values) / max(len(values), 1)
    m2, m3, m4 = (sum((v - mean) ** k for v in values) / max(n, 1) for k in (2, 3, 4))
    return (None, None) if not values or min(values) == max(values) else (m3 / m2**1.5, m4 / m2**2 - 3)


def test_running_shape_equals_brute_force(spark, scratch, history):
    start = lambda feed: [J.start_running_shape(feed, history, f"{scratch}/out", f"{scratch}/ck", DRAIN, watermark=WATERMARK)]
    live = closed(in_runs(spark, scratch, start)).collect()
    rows = J.read_batches(spark, f"{scratch}/out/shape").collect()
    assert len(rows) == len(live) > 50
    for row in rows:
        seen = [r for r in live if r.symbol == row.symbol and r.window_end <= row.window_end]
        past = [h for h in HISTORY if h[0] == row.symbol]
        assert row.n == len(seen) + len(past)
        for side, column in (("open", 1), ("close", 2)):
            expected = moments([h[column] for h in past] + [r[f"{side}_return"] for r in seen])
            found = row[f"skewness_{side}"], row[f"kurtosis_{side}"]
            assert found == expected if None in expected else found == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_shape_of_equal_and_missing_returns(spark, history):
    schema = "symbol string, window_end timestamp, open_return double, close_return double"
    ends = [T0 + dt.timedelta(days=day, seconds=s) for day in range(4) for s in range(day + 1)]
    live = spark.createDataFrame([("NEW", end, 0.1, None) for end in ends], schema)
    shape, state = ops.running_shape(ops.shape_state(history), live)
    assert {tuple(r)[3:] for r in shape.collect()} == {(None,) * 4}
    assert sorted((r.symbol, r.n, r.open_n, r.close_n) for r in state.collect()) == [("AAA", 3, 3, 3), ("NEW", 10, 10, 0), ("ZZZ", 1, 1, 1)]


def test_tick_returns_across_runs(spark, scratch):
    start = lambda feed: [J.start_tick_returns(feed, f"{scratch}/out", f"{scratch}/ck", DRAIN, watermark=WATERMARK)]
    ticks = in_runs(spark, scratch, start)
    end = ticks.agg(F.max("ts")).first()[0] - dt.timedelta(seconds=30)
    columns = ["symbol", "message_id", "ts", "open_return", "high_return", "low_return", "close_return", "volume"]
    expected = ops.tick_returns(ticks).withColumnRenamed("bar_id", "message_id").filter(F.col("ts") <= F.lit(end))
    found = J.read_batches(spark, f"{scratch}/out/returns").select(columns)
    assert found.count() > 200
    assert sorted(found.collect()) == sorted(expected.select(columns).collect())
    assert J.read_batches(spark, f"{scratch}/out/quarantine").count() == 2


def test_pipeline_resumes_between_two_outputs(spark, scratch, history, monkeypatch):
    def start(feed):
        return J.start_pipeline(feed, history, f"{scratch}/live", DRAIN, spool_sender(f"{scratch}/spool"), WATERMARK)

    publish, stops = J._publish_stats, [0]

    def stop_first(*args):
        stops[0] += 1
        if stops[0] == 2:
            raise RuntimeError("stopped between two outputs")
        publish(*args)

    monkeypatch.setattr(J, "_publish_stats", stop_first)
    rows, copies = feed_rows()
    for part in (rows[:120], rows[120:] + copies):
        land(spark, f"{scratch}/landing", part)
    with pytest.raises(Exception, match="stopped between"):
        J.run_until_drained(*start(stream(spark, f"{scratch}/landing")))
    J.run_until_drained(*start(stream(spark, f"{scratch}/landing")))
    live = closed(ops.parse_ticks(batch_messages(spark, rows, copies)))
    key = ["symbol", "window_end"]
    stats = J.read_batches(spark, f"{scratch}/live/stats/stats").select(*key, "n").collect()
    assert sorted(stats) == sorted(ops.running_stats(history, live).select(*key, "n").collect())
    assert J.read_batches(spark, f"{scratch}/live/windows").count() == len(stats)
    lines = {row.value for row in spark.read.text(f"{scratch}/spool").collect()}
    assert len(lines) == 2 * len(stats)  # a point that was sent again is the same line


def test_ten_second_trigger_and_preview(spark, scratch, history, capsys):
    rows, _ = feed_rows()
    land(spark, f"{scratch}/landing", rows)
    queries = J.start_pipeline(stream(spark, f"{scratch}/landing"), history, f"{scratch}/live", watermark=WATERMARK, preview=10)
    try:
        for query in queries:
            query.processAllAvailable()
        assert queries[1].lastProgress is not None
    finally:
        for query in queries:
            query.stop()
    printed = capsys.readouterr().out
    assert "only showing top 10 rows" in printed and "_HISTORICAL" in printed and '"symbol"' in printed


RECORDS = [(b"9007199254740993", b'{"symbol":"A"}'), (b"2", b"\xff\x00"), (b"2", b"\xff\x00"), (b"3", b""), (b"4", None)]


class MadeUpQueue(DataSource):
    """A queue with a few made-up records, of which the first `until` have been sent."""

    @classmethod
    def name(cls):
        return "made_up_queue"

    def schema(self):
        return "key binary, value binary, timestamp timestamp, topic string, offset long"

    def streamReader(self, schema):
        return MadeUpReader(int(self.options["until"]))


class MadeUpReader(DataSourceStreamReader):
    def __init__(self, until):
        self.until = until

    def initialOffset(self):
        return {"next": 0}

    def latestOffset(self):
        return {"next": self.until}

    def partitions(self, start, end):
        return [InputPartition(i) for i in range(start["next"], end["next"])]

    def read(self, partition):
        sent = dt.datetime(2026, 3, 6, 14, 30, 0, 123456 + partition.value, dt.timezone.utc)
        yield (*RECORDS[partition.value], sent, "bars", partition.value)


def test_queue_messages_resume_from_their_offset(spark, scratch):
    spark.dataSource.register(MadeUpQueue)
    for until in (2, 5):
        messages = read_message_queue(spark, "made_up_queue", until=until)
        J.run_until_drained(
            J.store_messages(messages, f"{scratch}/messages", f"{scratch}/ck1", DRAIN),
            J.quarantine_rejects(messages, f"{scratch}/rejects", f"{scratch}/ck2", DRAIN),
        )
    rows = spark.read.parquet(f"{scratch}/messages")
    assert sorted((r.message_id, bytes(r.data)) for r in rows.collect()) == [
        (2, b"\xff\x00"), (2, b"\xff\x00"), (3, b""), (4, b""), (9007199254740993, b'{"symbol":"A"}')
    ]
    assert {r.publish_time.microsecond for r in rows.collect()} == {123456 + i for i in range(5)}
    assert J.read_batches(spark, f"{scratch}/rejects").count() == 4
    assert decoded_messages(queue_messages(spark.createDataFrame([], "key binary, value binary, timestamp timestamp"))).count() == 0


def test_a_connector_may_name_its_columns_otherwise(spark, scratch):
    def to_records(rows):
        return rows.select(F.col("value").cast("string").cast("binary").alias("key"), F.lit(b"x").alias("value"), "timestamp")

    messages = read_message_queue(spark, "rate-micro-batch", to_records, rowsPerBatch=3)
    J.run_until_drained(J.store_messages(messages, f"{scratch}/messages", f"{scratch}/checkpoint", DRAIN))
    assert sorted((r.message_id, bytes(r.data)) for r in spark.read.parquet(f"{scratch}/messages").collect()) == [(i, b"x") for i in range(3)]
