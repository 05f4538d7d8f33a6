"""Structured Streaming jobs over a feed of messages.

Every job takes a streaming DataFrame of messages (message_id, publish_time,
data — from `read_message_stream` or any queue connector), output folders, a
checkpoint folder and a trigger, and returns the started StreamingQuery.
The transforms are the batch operators; only the plumbing differs:

* file sinks are exactly-once through their own commit log;
* `foreachBatch` writes go to `<folder>/batch_id=<b>` with overwrite, so a
  batch replayed after a failure rewrites its own output and nothing else;
* redelivered messages are dropped by a ledger of the ids already seen, so a
  message counts once however late it or its copies arrive;
* window returns use an event-time watermark on the payload time and are
  emitted once, in append mode, when the watermark passes the window end.

Use `trigger={"processingTime": "10 seconds"}` for a live feed and
`{"availableNow": True}` to drain what has landed and stop (backfills,
tests).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstats import operators as ops
from tickstats.functions.columns import bar_order_key, duration_seconds, simple_return
from tickstats.operators.returns import WINDOW_SIZE, WINDOW_SLIDE, end_returns, first_and_last
from tickstats.operators.stats import merge_states, moment_state, running_from_state
from tickstats.schemas import PRICE_FIELDS, TICK_COLUMNS
from tickstats.session import path_exists, written_once
from tickstats.sinks import points as P
from tickstats.sources.messages import decoded_messages
from tickstats.streaming.state import MomentStore, VersionedState

LIVE_TRIGGER = {"processingTime": "10 seconds"}
WATERMARK = "30 minutes"

Sender = Callable[[list[str]], None]


@contextmanager
def state_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Start queries inside this block with `partitions` state partitions.

    A streaming query copies the session's settings when it starts, and its
    stateful operators keep the shuffle partition count of their first start
    for the life of the checkpoint; choose it for the cluster, not for the
    session's batch work.  The session's own setting is restored on exit.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _start(writer, trigger: dict, checkpoint: str, name: str | None = None):
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def first_deliveries(batch: DataFrame, batch_id: int, checkpoint: str) -> DataFrame:
    """The messages of a batch that no earlier batch held, each once.

    A ledger beside the query's checkpoint keeps the ids seen by publish hour.
    Copies of a message share its publish time, so only the hours of this
    batch are read, however old they are: no message counts as too late, and
    no state grows in memory.  Ids of this and later batches are ignored, so a
    replayed batch gives the same rows.
    """
    ledger = f"{checkpoint}/delivered"
    batch = batch.dropDuplicates(["message_id"]).withColumn("hour", F.date_format("publish_time", "yyyyMMddHH"))
    hours = [row.hour for row in batch.select("hour").distinct().collect()]
    ids = batch.select("message_id", "hour", F.lit(batch_id).alias("batch_id"))
    known = f"{ledger}/hour={{{','.join(hours)}}}"
    if hours and path_exists(batch.sparkSession, known):
        seen = batch.sparkSession.read.option("basePath", ledger).parquet(known).filter(F.col("batch_id") < batch_id)
        batch = batch.join(seen.select("message_id"), "message_id", "left_anti")
    writer = ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("hour", "batch_id").parquet(ledger)
    return batch.drop("hour")


@contextmanager
def _held(df: DataFrame) -> Iterator[DataFrame]:
    """A table that several outputs of a batch use, computed once."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """All batch outputs written under `folder`, without the batch_id column."""
    df = spark.read.format(fmt).load(folder)
    return df.drop("batch_id")


# ------------------------------------------------------------------ landing


def land_messages(messages: DataFrame, out: str, checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Append every delivery, decoded to text, to a landing table: one row
    per delivered row, redeliveries included.  Nothing is parsed here."""
    landed = decoded_messages(messages)
    return _start(landed.writeStream.format("parquet").option("path", out), trigger, checkpoint)


def store_messages(messages: DataFrame, out: str, checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Append every delivery as it is to a table, for instance to keep what a queue will soon forget.  The
    table can be read again by `read_message_stream`."""
    return _start(messages.writeStream.format("parquet").option("path", out), trigger, checkpoint)


def ingest_ticks(
    messages: DataFrame,
    ticks_out: str,
    quarantine_out: str,
    checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
) -> StreamingQuery:
    """Deduplicate, validate and parse messages into a tick table, and put
    rejects (value and reason) into a quarantine table."""

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = ops.classify_messages(first_deliveries(batch, batch_id, checkpoint)).persist()
        try:
            _write_batch(classified.filter(F.col("reason").isNull()).select(*TICK_COLUMNS), ticks_out, batch_id)
            _write_batch(
                classified.filter(F.col("reason").isNotNull()).select("message_id", "value", "reason"),
                quarantine_out,
                batch_id,
            )
        finally:
            classified.unpersist()

    stream = decoded_messages(messages)
    return _start(stream.writeStream.foreachBatch(process), trigger, checkpoint)


def quarantine_rejects(
    messages: DataFrame, out: str, checkpoint: str, trigger: dict = LIVE_TRIGGER, preview: int = 0
) -> StreamingQuery:
    """Rejected messages with their reason, each message once.  With `preview`, the first
    messages of every batch, good or bad, are printed."""

    def process(batch: DataFrame, batch_id: int) -> None:
        if preview:
            batch.show(preview, truncate=False)
        with _held(ops.classify_messages(batch).filter(F.col("reason").isNotNull())) as rejects:
            rejects = first_deliveries(rejects, batch_id, checkpoint)
            _write_batch(rejects.select("message_id", "value", "reason"), out, batch_id)

    stream = decoded_messages(messages)
    return _start(stream.writeStream.foreachBatch(process), trigger, checkpoint)


# ------------------------------------------------------------------ window returns


def valid_ticks(messages: DataFrame) -> DataFrame:
    """Parsed ticks of a message stream (duplicates not yet removed)."""
    classified = ops.classify_messages(decoded_messages(messages))
    return classified.filter(F.col("reason").isNull()).select(*TICK_COLUMNS)


def window_returns_stream(
    messages: DataFrame,
    watermark: str = WATERMARK,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    min_ticks: int = 2,
) -> DataFrame:
    """Sliding event-time window returns of a message stream, for append
    mode: each window is emitted once, after the watermark (the largest
    payload time seen minus `watermark`) passes its end, and never revised.
    A tick arriving after its windows closed is dropped as late.
    """
    ticks = (
        valid_ticks(messages)
        .withWatermark("ts", watermark)
        .dropDuplicatesWithinWatermark(["message_id"])
    )
    clean = ops.clean_bars(ticks)
    ends = clean.groupBy("symbol", F.window("ts", size, slide).alias("window")).agg(*first_and_last(bar_order_key()))
    return ends.filter(F.col("n_ticks") >= min_ticks).select(
        "symbol",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n_ticks",
        *end_returns(),
    )


def start_window_returns(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
    watermark: str = WATERMARK,
    min_ticks: int = 2,
) -> StreamingQuery:
    """Continuously append closed-window returns to a table."""
    returns = window_returns_stream(messages, watermark=watermark, min_ticks=min_ticks)
    return _start(returns.writeStream.format("parquet").option("path", out).outputMode("append"), trigger, checkpoint)


def _export(points: DataFrame, folder: str, batch_id: int, send: Sender | None) -> None:
    """Write a batch of points and their line-protocol text, then hand the
    lines to `send` in batches of at most 1,000."""
    with _held(points) as points:
        _write_batch(points, f"{folder}/points", batch_id)
        lines = P.line_protocol(points, P.POINT_FIELD_KEYS, P.POINT_TAG_KEYS)
        _write_batch(lines, f"{folder}/lines", batch_id, fmt="text")
        if send is not None:
            P.send_lines(lines, send)


def start_return_points(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
    send: Sender | None = None,
    watermark: str = WATERMARK,
) -> StreamingQuery:
    """Live job, first output: closed-window returns as time-series points,
    written as points and line protocol and optionally sent."""

    def process(batch: DataFrame, batch_id: int) -> None:
        _export(P.return_points(batch), folder, batch_id, send)

    returns = window_returns_stream(messages, watermark=watermark)
    return _start(returns.writeStream.outputMode("append").foreachBatch(process), trigger, checkpoint)


def start_tick_points(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
    send: Sender | None = None,
) -> StreamingQuery:
    """Every valid tick straight out as a raw point tagged `tick`, each
    message once however often it is redelivered.  No event-time window."""

    def process(batch: DataFrame, batch_id: int) -> None:
        with _held(ops.classify_messages(batch).filter(F.col("reason").isNull())) as valid:
            ticks = first_deliveries(valid, batch_id, checkpoint).select(*TICK_COLUMNS)
            _export(P.tick_points(ticks), folder, batch_id, send)

    stream = decoded_messages(messages)
    return _start(stream.writeStream.foreachBatch(process), trigger, checkpoint)


# ------------------------------------------------------------------ running statistics


def start_running_stats(
    messages: DataFrame,
    history: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
    send: Sender | None = None,
    watermark: str = WATERMARK,
) -> StreamingQuery:
    """Live job, second output: running statistics per symbol after each
    closed window, over history plus every live return so far.

    History is reduced to per-symbol moments once, at the first start, and
    stored as state version -1; restarts reuse the newest committed state
    instead of rescanning.  Each non-empty batch:

    1. reads the newest committed state below its batch id;
    2. computes running statistics of its returns on top of that state and
       writes them (and their points and lines) under its batch id;
    3. writes the merged state as its own version, carrying over symbols it
       did not touch.

    A replayed batch reads the same state and rewrites the same files, so no
    return enters the statistics twice.  Batches without returns write
    nothing.  Outputs: `<folder>/stats`, `<folder>/points`, `<folder>/lines`,
    state in `<folder>/store`.
    """
    store = MomentStore(messages.sparkSession, f"{folder}/store")
    store.seed(history)

    def process(batch: DataFrame, batch_id: int) -> None:
        with _held(batch.select("symbol", "window_end", "open_return", "close_return")) as returns:
            if not returns.isEmpty():
                _publish_stats(store, returns, folder, batch_id, send)

    returns = window_returns_stream(messages, watermark=watermark)
    return _start(returns.writeStream.outputMode("append").foreachBatch(process), trigger, checkpoint)


def _publish_stats(
    store: MomentStore, returns: DataFrame, folder: str, batch_id: int, send: Sender | None, preview: int = 0
) -> None:
    """The statistics after each of a batch's returns, as a table and as points, and then the state after the batch."""
    state = store.state_before(batch_id)
    _write_batch(running_from_state(state, returns), f"{folder}/stats", batch_id)
    points = P.stats_points(store.spark.read.parquet(f"{folder}/stats/batch_id={batch_id}"))
    if preview:
        points.show(preview, truncate=False)
    _export(points, folder, batch_id, send)
    store.write(batch_id, merge_states(state, moment_state(returns)))


def start_running_shape(
    messages: DataFrame,
    history: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
    watermark: str = WATERMARK,
) -> StreamingQuery:
    """Skewness and kurtosis per symbol after each closed window, over history plus every live return so far, in
    `<folder>/shape`.  State and restarts work as in `start_running_stats`."""
    store = VersionedState(messages.sparkSession, f"{folder}/store")
    store.start_from(lambda: ops.shape_state(history))

    def process(batch: DataFrame, batch_id: int) -> None:
        with _held(batch.select("symbol", "window_end", "open_return", "close_return")) as returns:
            if not returns.isEmpty():
                shape, state = ops.running_shape(store.read(store.latest_below(batch_id)), returns)
                _write_batch(shape, f"{folder}/shape", batch_id)
                store.write(batch_id, state)

    returns = window_returns_stream(messages, watermark=watermark)
    return _start(returns.writeStream.outputMode("append").foreachBatch(process), trigger, checkpoint)


# ------------------------------------------------------------------ alerts


def start_return_alerts(
    messages: DataFrame,
    history: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
    limit: float = 3.0,
    watermark: str = WATERMARK,
) -> StreamingQuery:
    """Alerts for closed windows whose return lies more than `limit` deviations from the mean of the symbol's history,
    appended to `<folder>/alerts` as soon as the window closes.

    The history's statistics are computed at the first start and kept in `<folder>/history_stats`; live returns never enter
    them.  The file sink's log and the checkpoint make each alert appear once, also across restarts."""
    stats = written_once(messages.sparkSession, f"{folder}/history_stats", lambda: ops.return_stats(history))
    alerts = ops.return_alerts(window_returns_stream(messages, watermark=watermark), stats, limit)
    writer = alerts.writeStream.format("parquet").option("path", f"{folder}/alerts").outputMode("append")
    return _start(writer, trigger, checkpoint)


# ------------------------------------------------------------------ tick returns


def start_tick_returns(
    messages: DataFrame, folder: str, checkpoint: str, trigger: dict = LIVE_TRIGGER, watermark: str = WATERMARK
) -> StreamingQuery:
    """The return of every tick against the symbol's tick before it, in `<folder>/returns`, and rejected messages in
    `<folder>/quarantine`.

    Ticks arrive out of order, so one is paired only when the watermark (the largest tick time seen, in whole milliseconds,
    minus `watermark`) has reached it.  Between batches the job keeps the ticks that still wait and each symbol's last paired
    one.  A tick that comes after the watermark had passed it is dropped as late.  A replayed batch starts from
    the same state and rewrites its own output, so no return is lost or repeated."""
    spark = messages.sparkSession
    store = VersionedState(spark, f"{folder}/store")
    nothing = ops.classify_messages(spark.createDataFrame([], "message_id long, value string")).select(*TICK_COLUMNS)
    store.start_from(lambda: nothing.withColumn("paired", F.lit(True)))
    order = bar_order_key(tie="message_id")
    delay = duration_seconds(watermark) * 1_000_000

    def reached(newest: int | None) -> int:
        return -(1 << 62) if newest is None else newest // 1000 * 1000 - delay

    def pair(ticks: DataFrame, batch_id: int) -> None:
        state = store.read(store.latest_below(batch_id))
        newest = F.max(F.unix_micros("ts"))
        before, now = state.agg(newest).first()[0], ticks.agg(newest).first()[0]
        if now is None:
            return
        passed, watermark_at = reached(before), reached(max(now, before or now))
        at = F.unix_micros("ts")
        ticks = ticks.filter(at > passed).withColumn("paired", F.lit(False))
        with _held(state.unionByName(ticks)) as held:
            due = held.filter(F.col("paired") | (at <= watermark_at))
            pairs = ops.with_previous(due, "symbol", "ts", order, PRICE_FIELDS, dedupe_on="message_id")
            returns = pairs.filter(~F.col("paired") & F.col("prev").isNotNull()).select(
                "symbol",
                "message_id",
                "ts",
                *[simple_return(F.col(p), F.col(f"prev.{p}")).alias(f"{p}_return") for p in PRICE_FIELDS],
                "volume",
            )
            _write_batch(returns, f"{folder}/returns", batch_id)
            last = due.groupBy("symbol").agg(F.max_by(F.struct(*TICK_COLUMNS), order).alias("tick"))
            waiting = held.filter(~F.col("paired") & (at > watermark_at))
            store.write(batch_id, last.select("tick.*", F.lit(True).alias("paired")).unionByName(waiting))

    def process(batch: DataFrame, batch_id: int) -> None:
        with _held(ops.classify_messages(batch)) as classified, _held(first_deliveries(classified, batch_id, checkpoint)) as new:
            rejects = new.filter(F.col("reason").isNotNull()).select("message_id", "value", "reason")
            _write_batch(rejects, f"{folder}/quarantine", batch_id)
            pair(new.filter(F.col("reason").isNull()).select(*TICK_COLUMNS), batch_id)

    return _start(decoded_messages(messages).writeStream.foreachBatch(process), trigger, checkpoint)


# ------------------------------------------------------------------ late ticks


def late_ticks(messages: DataFrame, returns: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Ticks that a window job left out as late, per closed window: symbol,
    window_start, window_end, landed, used and late.

    `messages` are the stored messages that the job was fed, and `returns`
    what it wrote with `min_ticks=1`.  The windows up to the last one written
    are closed; a tick that landed for one of them and was not counted there
    came after the watermark had passed.
    """
    ticks = ops.clean_bars(ops.parse_ticks(messages))
    landed = ticks.groupBy("symbol", F.window("ts", size, slide).alias("w")).agg(F.count(F.lit(1)).alias("landed"))
    landed = landed.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "landed")
    closed = returns.agg(F.max("window_end").alias("closed"))
    used = returns.select("symbol", "window_start", F.col("n_ticks").alias("used"))
    compared = landed.join(closed, F.col("window_end") <= F.col("closed")).join(used, ["symbol", "window_start"], "left")
    used = F.coalesce("used", F.lit(0))
    late = compared.select("symbol", "window_start", "window_end", "landed", used.alias("used"), (F.col("landed") - used).alias("late"))
    return late.filter(F.col("late") > 0)


def start_pipeline(
    messages: DataFrame,
    history: DataFrame,
    folder: str,
    trigger: dict = LIVE_TRIGGER,
    send: Sender | None = None,
    watermark: str = WATERMARK,
    preview: int = 0,
) -> list[StreamingQuery]:
    """The whole live job over one feed, as two queries below `folder`.

    The first puts rejected messages into `quarantine`.  The second computes closed-window returns once and writes all that
    follows from them: the returns (`windows`), their points (`returns`), and running statistics with their points (`stats`),
    all exported as line protocol and, with `send`, sent.  The state after a batch is written last.  If the job stops
    between two outputs, the whole batch runs again from the state before it and rewrites each of them.

    With `preview`, the first messages and the first statistics points of every batch are printed.  Returns the started queries."""
    store = MomentStore(messages.sparkSession, f"{folder}/stats/store")
    store.seed(history)

    def process(batch: DataFrame, batch_id: int) -> None:
        with _held(batch) as returns:
            if not returns.isEmpty():
                _write_batch(returns, f"{folder}/windows", batch_id)
                _export(P.return_points(returns), f"{folder}/returns", batch_id, send)
                _publish_stats(store, returns, f"{folder}/stats", batch_id, send, preview)

    returns = window_returns_stream(messages, watermark=watermark).writeStream.outputMode("append")
    return [
        quarantine_rejects(messages, f"{folder}/quarantine", f"{folder}/_checkpoints/quarantine", trigger, preview),
        _start(returns.foreachBatch(process), trigger, f"{folder}/_checkpoints/outputs"),
    ]


def preview(stream: DataFrame, rows: int = 10, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Print the first `rows` rows of every micro-batch to the console, for
    looking at a feed while developing; not for production output."""
    console = stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
    return console.trigger(**trigger).start()


def run_until_drained(*queries: StreamingQuery) -> None:
    """Wait for queries started with `availableNow` to finish; re-raise a
    failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
