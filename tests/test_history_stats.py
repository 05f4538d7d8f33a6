"""History scan, cleaning and rejects, and the statistics built on them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickstats import operators as ops
from tickstats.functions import moments as M

LINES = [
    "openReturn,closeReturn",
    "0.01,0.02",
    "-0.01,",
    ",0.04",
    "0.03,-0.02",
    "0.5",
    "0.1,0.2,0.3",
    "abc,0.01",
    "",
]

PATH = "returns/JPM/part-00000.csv"
T0 = dt.datetime(2020, 3, 9, 9, 31, 0)


def lines_df(spark, lines=LINES, path=PATH):
    return spark.createDataFrame(
        [(path, i + 1, line) for i, line in enumerate(lines)], "file_path string, line_no int, line string"
    )


def test_scan_keeps_rows_of_header_width(spark):
    rows = ops.history_scan(lines_df(spark)).orderBy("line_no").collect()
    assert [(r.line_no, r.open_text, r.close_text) for r in rows] == [
        (2, "0.01", "0.02"),
        (3, "-0.01", None),
        (4, None, "0.04"),
        (5, "0.03", "-0.02"),
        (8, "abc", "0.01"),
    ]
    assert {r.symbol for r in rows} == {"JPM"}


def test_clean_fills_empty_cells_and_drops_junk(spark):
    rows = ops.clean_history(ops.history_scan(lines_df(spark))).orderBy("line_no").collect()
    assert [(r.open_return, r.close_return) for r in rows] == [(0.01, 0.02), (-0.01, 0.0), (0.0, 0.04), (0.03, -0.02)]


def test_rejects_cover_every_dropped_data_line_once(spark):
    rows = ops.history_rejects(lines_df(spark)).orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in rows] == [(6, "field_count"), (7, "field_count"), (8, "bad_number")]


def test_cells_quoted_padded_scientific_and_junk(spark):
    lines = [
        "﻿a,b,index",
        '"0.5",  1e-2 ,7',
        " 2.5E+1 ,NaN,8",
        "#DIV/0!,1,9",
        "n/a,1,10",
        "--,1,11",
        "1,2,x",
        "1,Infinity,12",
    ]
    df = lines_df(spark, lines, "returns/ABCD B/part-00001.csv")
    clean = {r.line_no: (r.open_return, r.close_return) for r in ops.clean_history(ops.history_scan(df)).collect()}
    assert clean == {2: (0.5, 0.01), 7: (1.0, 2.0)}
    newest = ops.newest_first(df, k=100).collect()
    assert [(r.rank, r["index"], r.line_no) for r in newest] == [(1, 7, 2)]
    assert {r.symbol for r in newest} == {"ABCD B"}


def test_newest_first_orders_ties_and_limits(spark):
    lines = ["a,b,index"] + [f"0.{i},0.{i},{i % 3}" for i in range(1, 8)]
    top = ops.newest_first(lines_df(spark, lines), k=4).collect()
    assert [(r.rank, r["index"], r.line_no) for r in top] == [(1, 2, 3), (2, 2, 6), (3, 1, 2), (4, 1, 5)]


def history_rows(spark):
    return ops.clean_history(ops.history_scan(lines_df(spark)))


def test_return_stats_of_history(spark):
    r = ops.return_stats(history_rows(spark)).collect()[0]
    assert r.n == 4
    assert r.avg_open_return == pytest.approx(0.0075)
    assert r.avg_close_return == pytest.approx(0.01)
    assert r.std_open_return == pytest.approx(0.017078, abs=1e-6)
    assert r.std_close_return == pytest.approx(0.02582, abs=1e-6)
    assert r.volatility_open == pytest.approx(0.439155, abs=1e-6)
    assert r.volatility_close == pytest.approx(0.387298, abs=1e-6)


def test_return_shape_of_history(spark):
    r = ops.return_shape(history_rows(spark)).collect()[0]
    assert r.skewness_open == pytest.approx(0.434651, abs=1e-6)
    assert r.skewness_close == pytest.approx(0.0, abs=1e-9)
    assert r.kurtosis_open == pytest.approx(-1.154286, abs=1e-6)
    assert r.kurtosis_close == pytest.approx(-1.36, abs=1e-6)


def test_shape_and_deviation_are_null_for_one_row(spark):
    one = spark.createDataFrame([("X", 0.1, 0.2)], "symbol string, open_return double, close_return double")
    shape = ops.return_shape(one).collect()[0]
    stats = ops.return_stats(one).collect()[0]
    assert shape.skewness_open is None and shape.kurtosis_close is None
    assert stats.std_open_return is None and stats.volatility_open is None


def live_rows(spark):
    schema = "symbol string, window_end timestamp, open_return double, close_return double"
    return spark.createDataFrame(
        [
            ("JPM", T0 + dt.timedelta(seconds=15), 0.1, 0.2),
            ("JPM", T0 + dt.timedelta(seconds=25), -0.1, -0.25),
            ("GS", T0 + dt.timedelta(seconds=15), None, -0.2),
        ],
        schema,
    )


@pytest.mark.parametrize("segment", [10, 86_400])
def test_running_stats(spark, segment):
    rows = ops.running_stats(history_rows(spark), live_rows(spark), bucket_seconds=segment).collect()
    got = {(r.symbol, int((r.window_end - T0).total_seconds())): r for r in rows}
    assert set(got) == {("JPM", 15), ("JPM", 25), ("GS", 15)}
    a, b, g = got[("JPM", 15)], got[("JPM", 25)], got[("GS", 15)]
    assert (a.n, b.n, g.n) == (5, 6, 1)
    assert a.avg_open_return == pytest.approx(0.026) and a.avg_close_return == pytest.approx(0.048)
    assert a.std_open_return == pytest.approx(0.043932, abs=1e-6)
    assert a.std_close_return == pytest.approx(0.087864, abs=1e-6)
    assert a.volatility_open == pytest.approx(0.591827, abs=1e-6)
    assert a.volatility_close == pytest.approx(0.546302, abs=1e-6)
    assert b.avg_open_return == pytest.approx(0.005) and b.avg_close_return == pytest.approx(-0.001667, abs=1e-6)
    assert b.std_open_return == pytest.approx(0.06473, abs=1e-6)
    assert b.std_close_return == pytest.approx(0.144833, abs=1e-6)
    assert b.volatility_open == pytest.approx(0.077244, abs=1e-6)
    assert b.volatility_close == pytest.approx(-0.011507, abs=1e-6)
    assert g.avg_close_return == pytest.approx(-0.2)
    assert g.avg_open_return is None and g.std_close_return is None and g.volatility_close is None


def test_latest_stats_equals_last_running_row(spark):
    latest = {r.symbol: r for r in ops.latest_stats(history_rows(spark), live_rows(spark)).collect()}
    assert latest["JPM"].n == 6
    assert latest["JPM"].std_close_return == pytest.approx(0.144833, abs=1e-6)


def test_chan_merge(spark):
    df = spark.range(1).select(
        *M.merge(
            M.Moments(F.lit(4).cast("long"), F.lit(0.0075), F.lit(0.000875)),
            M.Moments(F.lit(2).cast("long"), F.lit(0.0), F.lit(0.02)),
        ).aliased("m")
    )
    r = df.collect()[0]
    assert (r.m_n, r.m_mean, r.m_m2) == (6, pytest.approx(0.005), pytest.approx(0.02095))
    empty = spark.range(1).select(
        *M.merge(
            M.Moments(F.lit(0).cast("long"), F.lit(None).cast("double"), F.lit(0.0)),
            M.Moments(F.lit(2).cast("long"), F.lit(1.5), F.lit(0.5)),
        ).aliased("m")
    ).collect()[0]
    assert (empty.m_n, empty.m_mean, empty.m_m2) == (2, 1.5, 0.5)


def test_state_merge_is_order_independent(spark):
    rows = history_rows(spark).select("symbol", "open_return", "close_return").unionByName(
        live_rows(spark).select("symbol", "open_return", "close_return")
    )
    whole = {r.symbol: r for r in ops.moment_state(rows).collect()}
    parts = rows.randomSplit([0.5, 0.5], seed=7)
    merged = {r.symbol: r for r in ops.merge_states(ops.moment_state(parts[1]), ops.moment_state(parts[0])).collect()}
    for sym, w in whole.items():
        m = merged[sym]
        assert (m.n, m.open_n, m.close_n) == (w.n, w.open_n, w.close_n)
        for c in ("open_mean", "open_m2", "close_mean", "close_m2"):
            if w[c] is None:
                assert m[c] is None
            else:
                assert m[c] == pytest.approx(w[c], abs=1e-12)
