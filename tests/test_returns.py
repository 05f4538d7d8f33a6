"""Bar-to-bar returns, window returns and the literal window fold on small
hand-built bars (times are seconds after 2020-03-09 09:31:00 UTC)."""

import datetime as dt

import pytest

from tickstats import operators as ops

T0 = dt.datetime(2020, 3, 9, 9, 31, 0)
BAR_SCHEMA = (
    "bar_id long, symbol string, ts timestamp, open double, high double, low double, "
    "close double, volume double, id string"
)

BARS = [
    (1, "JPM", 1, 100.0, 110.0, 90.0, 105.0, 1000.0, None),
    (2, "JPM", 6, 102.0, 121.0, 99.0, 84.0, 2000.0, None),
    (3, "JPM", 12, 110.0, 132.0, 81.0, 126.0, 3000.0, None),
    (4, "JPM", 22, 99.0, 99.0, 81.0, 94.5, 4000.0, None),
    (5, "GS", 2, 0.0, 50.0, 40.0, 50.0, 10.0, None),
    (6, "GS", 8, 45.0, 55.0, 30.0, 40.0, 20.0, None),
]


def bars_df(spark, rows):
    return spark.createDataFrame(
        [(b, s, T0 + dt.timedelta(seconds=t), o, h, lo, c, v, i) for b, s, t, o, h, lo, c, v, i in rows],
        BAR_SCHEMA,
    )


def seconds(ts):
    return int((ts - T0).total_seconds())


def approx(v):
    return None if v is None else pytest.approx(v, abs=1e-6)


def test_tick_returns(spark):
    rows = ops.tick_returns(bars_df(spark, BARS)).collect()
    got = {(r.symbol, seconds(r.ts)): (r.open_return, r.high_return, r.low_return, r.close_return, r.volume) for r in rows}
    assert got == {
        ("JPM", 6): (approx(0.02), approx(0.1), approx(0.1), approx(-0.2), 2000.0),
        ("JPM", 12): (approx(0.078431), approx(0.090909), approx(-0.181818), approx(0.5), 3000.0),
        ("JPM", 22): (approx(-0.1), approx(-0.25), approx(0.0), approx(-0.25), 4000.0),
        ("GS", 8): (None, approx(0.1), approx(-0.25), approx(-0.2), 20.0),
    }


def test_tick_returns_cross_buckets_and_duplicates(spark):
    # One-second buckets force every previous bar to come from an earlier
    # bucket; repeated rows and a tie on ts broken by id must not matter.
    rows = BARS + [BARS[1], BARS[2], (7, "JPM", 12, 111.0, 1.0, 1.0, 1.0, 1.0, "b")]
    a = ops.tick_returns(bars_df(spark, rows), bucket_seconds=1)
    b = ops.tick_returns(bars_df(spark, rows), bucket_seconds=3600)
    key = ["bar_id"]
    assert sorted(a.orderBy(key).collect()) == sorted(b.orderBy(key).collect())
    assert a.count() == 5
    tie = {r.bar_id: r for r in a.collect()}
    # bar 3 (id NULL) sorts before bar 7 (id "b") at the same ts
    assert tie[7].open_return == pytest.approx(111.0 / 110.0 - 1)
    assert tie[4].open_return == pytest.approx(99.0 / 111.0 - 1)


def test_tick_returns_scale_invariant(spark):
    scaled = [(b, s, t, o * 7.5, h * 7.5, lo * 7.5, c * 7.5, v, i) for b, s, t, o, h, lo, c, v, i in BARS]
    a = {r.bar_id: r for r in ops.tick_returns(bars_df(spark, BARS)).collect()}
    b = {r.bar_id: r for r in ops.tick_returns(bars_df(spark, scaled)).collect()}
    for k in a:
        for c in ("open_return", "high_return", "low_return", "close_return"):
            if a[k][c] is None:
                assert b[k][c] is None
            else:
                assert b[k][c] == pytest.approx(a[k][c], rel=1e-9)


def test_window_returns(spark):
    rows = ops.window_returns(bars_df(spark, BARS)).collect()
    got = {
        (r.symbol, seconds(r.window_start), seconds(r.window_end)): (
            r.n_ticks, r.open_return, r.high_return, r.low_return, r.close_return, r.volume
        )
        for r in rows
    }
    # One-bar windows [-10, 5) and [20, 35) give no row.
    assert got == {
        ("JPM", 0, 15): (3, approx(0.1), approx(0.2), approx(-0.1), approx(0.2), 3000.0),
        ("JPM", 10, 25): (2, approx(-0.1), approx(-0.25), approx(0.0), approx(-0.25), 4000.0),
        ("GS", 0, 15): (2, None, approx(0.1), approx(-0.25), approx(-0.2), 20.0),
    }


def test_window_returns_count_repeated_bars_once(spark):
    rows = ops.window_returns(bars_df(spark, BARS + BARS[:3])).collect()
    assert sorted(r.n_ticks for r in rows) == [2, 2, 3]


def test_tumbling_windows_hold_each_bar_once(spark):
    rows = ops.tumbling_returns(bars_df(spark, BARS)).collect()
    got = {(r.symbol, seconds(r.window_start)): r.n_ticks for r in rows}
    assert got == {("JPM", 0): 3, ("GS", 0): 2}


def test_window_fold(spark):
    rows = ops.window_fold(bars_df(spark, BARS)).collect()
    got = {(r.symbol, seconds(r.window_start)): (r.open, r.high, r.low, r.close, r.volume) for r in rows}
    assert got == {
        ("JPM", -10): (100.0, 110.0, 90.0, 105.0, 1000.0),
        ("JPM", 0): (approx(-1.000156), approx(-1.000689), approx(-1.001122), approx(-0.997727), 1000.0),
        ("JPM", 10): (approx(0.333333), approx(0.333333), approx(0.0), approx(0.111111), 3000.0),
        ("JPM", 20): (99.0, 99.0, 81.0, 94.5, 4000.0),
        ("GS", -10): (0.0, 50.0, 40.0, 50.0, 10.0),
        ("GS", 0): (approx(0.25), approx(-0.090909), approx(0.333333), approx(-1.0), 10.0),
    }


def test_rewindow_gives_two_windows_per_return(spark):
    returns = ops.window_returns(bars_df(spark, BARS))
    rows = ops.rewindow_returns(returns).collect()
    assert len(rows) == 6
    for r in rows:
        instant = seconds(r.window_end) - 1e-6
        assert seconds(r.rewindow_start) <= instant < seconds(r.rewindow_end)
        assert seconds(r.rewindow_end) - seconds(r.rewindow_start) == 15
        assert seconds(r.rewindow_start) % 10 == 0


def test_non_finite_prices_count_as_null(spark):
    rows = [
        (1, "X", 0, 10.0, 10.0, 10.0, 10.0, 1.0, None),
        (2, "X", 1, float("nan"), 11.0, float("inf"), 11.0, 1.0, None),
        (3, "X", 2, 12.0, 12.0, 12.0, 12.0, float("inf"), None),
    ]
    got = {r.bar_id: r for r in ops.tick_returns(bars_df(spark, rows)).collect()}
    assert got[2].open_return is None and got[2].low_return is None
    assert got[3].open_return is None  # previous open is NULL
    assert got[3].volume is None
    assert got[3].close_return == pytest.approx(12.0 / 11.0 - 1)


def test_bar_gaps_across_empty_hours(spark):
    rows = [
        (1, "X", 0, 1.0, 1.0, 1.0, 1.0, 1.0, None),
        (2, "X", 10, 1.0, 1.0, 1.0, 1.0, 1.0, None),
        (3, "X", 3 * 3600 + 5, 1.0, 1.0, 1.0, 1.0, 1.0, None),
        (3, "X", 3 * 3600 + 5, 1.0, 1.0, 1.0, 1.0, 1.0, None),
        (4, "X", 3 * 3600 + 400, 1.0, 1.0, 1.0, 1.0, 1.0, None),
        (5, "Y", 20, 1.0, 1.0, 1.0, 1.0, 1.0, None),
    ]
    gaps = ops.bar_gaps(bars_df(spark, rows), min_gap_seconds=300).collect()
    got = sorted((r.symbol, r.bar_id, seconds(r.gap_start), seconds(r.gap_end), r.gap_seconds) for r in gaps)
    assert got == [("X", 3, 10, 10805, 10795.0), ("X", 4, 10805, 11200, 395.0)]
