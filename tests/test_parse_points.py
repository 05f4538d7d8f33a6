"""Message parsing and rejects, points, line protocol and batched sending."""

import datetime as dt

from pyspark.sql import functions as F

from tickstats import operators as ops
from tickstats.sinks import points as P
from tickstats.sources.messages import decode_payload

TS = '"timestamp":"2020-03-09 09:31:00"'

# The first payload is a usual feed message; the others are made up for the test.
MESSAGES = [
    (1, '{"volume":"931122","symbol":"JPM","high":"96.8200","low":"95.1400","close":"95.1600","open":"96.5700",' + TS + "}"),
    (2, '{"symbol":"GS","open":1,"high":2,"low":0.5,"close":1.5,"volume":7,"id":"a","venue":"X",' + TS + "}"),
    (3, '{"symbol":"GS","open":null,"high":"",' + TS + "}"),
    (4, '{"symbol":"GS","open":"abc",' + TS + "}"),
    (5, '{"symbol":"GS","open":"NaN",' + TS + "}"),
    (6, '{"symbol":"GS",'),
    (7, "[1]"),
    (8, "null"),
    (9, ""),
    (10, "{}"),
    (11, '{"symbol":"GS","open":"1"}'),
    (12, '{"symbol":"GS","open":" 1.5 ","volume":"1,024.50",' + TS + "}"),
    (13, '{"symbol":"gs","open":"-","timestamp":"2026-03-06T25:61:00"}'),
    (14, '{"symbol":"GS","timestamp":"2026-03-06 14:31:07.1234567"}'),
    (15, '{"symbol":"BRK B","volume":"931.0","timestamp":"2026-03-06 14:31:07.5","close":"Infinity"}'),
    (16, '{"symbol":"A.B","timestamp":"2026-03-06 14:31:07.5","close":" 2e3 "}'),
    (17, '"JPM"'),
    (18, '{"symbol":123,' + TS + "}"),
    (19, '{"symbol":"","open":1,' + TS + "}"),
    (20, '{"symbol":"GS","open":true,' + TS + "}"),
    (21, '{"symbol":"GS","high":{"x":1},' + TS + "}"),
    (22, '{"symbol":"GS","low":[1],' + TS + "}"),
]

EXPECTED_REASONS = {
    1: None, 2: None, 3: None, 4: "bad_number", 5: "bad_number", 6: "malformed_json", 7: "malformed_json",
    8: "malformed_json", 9: "malformed_json", 10: "missing_symbol", 11: "bad_timestamp", 12: "bad_number",
    13: "bad_timestamp", 14: "bad_timestamp", 15: "bad_number", 16: None, 17: "malformed_json",
    18: "missing_symbol", 19: "missing_symbol", 20: "bad_number", 21: "bad_number", 22: "bad_number",
}


def messages_df(spark, rows=MESSAGES):
    return spark.createDataFrame(rows, "message_id long, value string")


def test_reasons(spark):
    got = {r.message_id: r.reason for r in ops.classify_messages(messages_df(spark)).collect()}
    assert got == EXPECTED_REASONS


def test_tick_values(spark):
    ticks = {r.message_id: r for r in ops.parse_ticks(messages_df(spark)).collect()}
    assert set(ticks) == {k for k, v in EXPECTED_REASONS.items() if v is None}
    one = ticks[1]
    assert (one.symbol, one.open, one.high, one.low, one.close, one.volume, one.id) == (
        "JPM", 96.57, 96.82, 95.14, 95.16, 931122.0, None,
    )
    assert one.ts == dt.datetime(2020, 3, 9, 9, 31, 0)
    assert (ticks[2].open, ticks[2].volume, ticks[2].id) == (1.0, 7.0, "a")
    assert (ticks[3].open, ticks[3].high, ticks[3].low) == (0.0, 0.0, 0.0)
    assert ticks[16].close == 2000.0 and ticks[16].symbol == "A.B"


def test_missing_numbers_can_stay_null(spark):
    ticks = {r.message_id: r for r in ops.parse_ticks(messages_df(spark), missing=None).collect()}
    assert ticks[3].open is None and ticks[3].volume is None


def test_redelivered_messages_count_once(spark):
    rows = MESSAGES + MESSAGES[:5]
    assert ops.parse_ticks(messages_df(spark, rows)).count() == 4
    rejects = ops.rejected_messages(messages_df(spark, rows))
    assert rejects.count() == 18
    counts = {r.reason: r.messages for r in ops.reject_counts(rejects).collect()}
    assert counts == {"malformed_json": 5, "missing_symbol": 3, "bad_timestamp": 3, "bad_number": 7}


def test_invalid_utf8_becomes_replacement_character(spark):
    # Made-up payload bytes: a latin-1 byte inside an otherwise valid message.
    raw = b'{"symbol":"GS","venue":"Maison-\xc9change",' + TS.encode() + b"}"
    df = spark.createDataFrame([(1, bytearray(raw)), (2, bytearray(b""))], "message_id long, data binary")
    decoded = df.select("message_id", decode_payload("data").alias("value"))
    values = {r.message_id: r.value for r in decoded.collect()}
    assert values[1] == raw.decode("utf-8", "replace") and values[2] == ""
    assert ops.classify_messages(decoded).filter("message_id = 1").collect()[0].reason is None


T0 = dt.datetime(2020, 3, 9, 9, 31, 0)


def returns_df(spark):
    return spark.createDataFrame(
        [
            ("JPM", T0, T0 + dt.timedelta(seconds=15), 3, 0.1, 0.2, -0.1, 0.2, 3000.0),
            ("GS", T0, T0 + dt.timedelta(seconds=15), 2, None, 0.1, -0.25, -0.2, 20.0),
            ("BRK B", T0, T0 + dt.timedelta(seconds=15), 2, float("nan"), None, float("inf"), 1e-4, 1.5e20),
            ("EMPTY", T0, T0 + dt.timedelta(seconds=15), 2, None, None, None, None, None),
        ],
        "symbol string, window_start timestamp, window_end timestamp, n_ticks long, open_return double, "
        "high_return double, low_return double, close_return double, volume double",
    )


def test_return_points_and_line_protocol(spark):
    points = P.return_points(returns_df(spark))
    got = {r.measurement: r for r in points.collect()}
    assert set(got) == {"time_seriesJPM", "time_seriesGS", "time_seriesBRK B"}
    assert got["time_seriesGS"].fields == {"close": -0.2, "high": 0.1, "low": -0.25, "volume": 20.0}
    assert got["time_seriesJPM"].tags == {"tag": "return"}
    lines = {r.line for r in P.line_protocol(points).collect()}
    assert (
        "time_seriesJPM,tag=return close=0.2,high=0.2,low=-0.1,open=0.1,volume=3000 1583746275000000000" in lines
    )
    assert "time_seriesBRK\\ B,tag=return close=0.0001,volume=150000000000000000000 1583746275000000000" in lines


def test_line_protocol_paths_agree(spark):
    points = P.return_points(returns_df(spark))
    generic = sorted(r.line for r in P.line_protocol(points).collect())
    known = sorted(r.line for r in P.line_protocol(points, P.POINT_FIELD_KEYS, P.POINT_TAG_KEYS).collect())
    assert generic == known and len(known) == 3


def test_stats_points_field_names(spark):
    stats = spark.createDataFrame(
        [("JPM", T0, 5, 0.026, 0.048, 0.043932, 0.087864, 0.591827, 0.546302)],
        "symbol string, window_end timestamp, n long, avg_open_return double, avg_close_return double, "
        "std_open_return double, std_close_return double, volatility_open double, volatility_close double",
    )
    r = P.stats_points(stats).collect()[0]
    assert r.measurement == "JPM_HISTORICAL"
    assert set(r.fields) == {
        "avgOpenReturn", "avgCloseReturn", "stdOpenReturn", "stdCloseReturn", "volatilityOpen", "volatilityClose",
    }


VALUES = [
    0.0001, 3000.0, -1.25, 1e-20, 1.5e20, 123456.789, -0.0, 0.0, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, 0.5,
    12345678.9, 1e7, 9999999.0, 0.001, 0.00099, -2.5e-7, -123456789012.5, 1e22, 1.2345e-5, 100.0,
]


def test_plain_decimal_reads_back_exactly(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v double")
    out = [r.s for r in df.select(P.plain_decimal(F.col("v")).alias("s")).collect()]
    for v, s in zip(VALUES, out):
        assert "E" not in s and "e" not in s
        assert float(s) == v


def test_send_in_batches_of_1000(spark, scratch):
    lines = spark.range(2500).select(F.col("id").cast("string").alias("line")).coalesce(1)
    sizes_file = f"{scratch}/sizes"

    def send(batch):
        with open(sizes_file, "a") as f:
            f.write(f"{len(batch)}\n")

    P.send_lines(lines, send)
    with open(sizes_file) as f:
        assert [int(x) for x in f.read().split()] == [1000, 1000, 500]


def test_write_lines_overwrites(spark, scratch):
    target = f"{scratch}/lines"
    first = spark.range(3).select(F.col("id").cast("string").alias("line"))
    P.write_lines(first, target)
    P.write_lines(first.limit(1), target)
    assert spark.read.text(target).count() == 1


def test_export_writes_sends_and_overwrites(spark, data_dir, scratch):
    from tickstats.plans import batch

    base = f"{data_dir}/sf0.001"
    out = f"{scratch}/lines"
    sizes_file = f"{scratch}/sizes"

    def send(lines):
        with open(sizes_file, "a") as f:
            f.write(f"{len(lines)}\n")

    first = batch.export_points(spark, base, out=out, send=send).count()
    points = batch.return_points(spark, base).count() + batch.stats_points(spark, base).count()
    assert first == points > 0
    with open(sizes_file) as f:
        sizes = [int(x) for x in f.read().split()]
    assert sum(sizes) == points and max(sizes) <= 1000
    again = batch.export_points(spark, base, out=out).count()
    assert again == first and spark.read.text(out).count() == points


def test_only_one_whole_json_object_is_a_message(spark):
    # Payloads made up for the test: a valid object with something wrong around it.
    good = '{"symbol":"A","timestamp":"2026-03-06 14:33:00"}'
    bad = [f"{good} trailing", good + good, good + "}", f"{good},{good}", f"{good}] x", f"{good}]", good.replace('"', "'"), f"[{good}]"]
    messages = spark.createDataFrame(list(enumerate([good, f" {good}\n", *bad])), "message_id long, value string")
    reasons = {r.message_id: r.reason for r in ops.classify_messages(messages).collect()}
    assert reasons == {i: None if i < 2 else "malformed_json" for i in range(len(bad) + 2)}


def test_text_after_an_object_cannot_pass_for_its_end(spark):
    from tickstats.operators import classify_messages

    good = '{"symbol":"A","timestamp":"2026-03-06 14:30:00"}'
    values = [good, good + ',{"_end":"1"}]', good + "]", good + ",{}", good + " x"]
    rows = classify_messages(spark.createDataFrame(list(enumerate(values)), "message_id long, value string")).collect()
    assert [r.reason for r in sorted(rows)] == [None] + ["malformed_json"] * 4
