"""Risk operators against plain Python, on made-up returns and prices."""

import datetime as dt
import random

import pytest

from tickstats import operators as ops
from tickstats.schemas import BAR_SCHEMA

T0 = dt.datetime(2026, 3, 6, 14, 30, 0)


def bars_of(spark, closes, symbol="A", step=700):
    rows = [(i, symbol, T0 + dt.timedelta(seconds=i * step), *[c] * 4, 1.0, None, T0) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_tail_losses_equal_sorting(spark):
    rng = random.Random(5)
    returns = {
        "many": [rng.gauss(0, 0.01) for _ in range(3_000)],
        "ties": [rng.choice([-0.02, -0.01, 0.0, -0.0, 0.01]) for _ in range(1_001)],
        "gains": [rng.uniform(1e-300, 1e300) for _ in range(150)],
        "one": [-0.5],
    }
    rows = [(symbol, value) for symbol, values in returns.items() for value in values]
    found = {r.symbol: r for r in ops.tail_losses(spark.createDataFrame(rows, "symbol string, close_return double")).collect()}
    assert set(found) == set(returns)
    for symbol, values in returns.items():
        values, row = sorted(values), found[symbol]
        rank = -(-len(values) // 100)
        assert (row.n, row.loss_95, row.loss_99) == (len(values), values[-(-len(values) // 20) - 1], values[rank - 1])
        assert row.tail_mean == pytest.approx(sum(values[:rank]) / rank)


@pytest.mark.parametrize("seed", range(4))
def test_drawdown_equals_every_pair(spark, seed):
    rng = random.Random(seed)
    closes = [rng.choice([8.0, 9.0, 10.0, 11.0, 20.0, 0.0, None, float("nan"), float("inf")]) for _ in range(60)]
    falls = [
        ((later - earlier) / earlier, j, -i)
        for j, later in enumerate(closes)
        for i, earlier in enumerate(closes[:j])
        if later and earlier and 0 < later < 1e9 and 0 < earlier < 1e9
    ]
    change, trough, peak = min(falls)
    row = ops.drawdowns(bars_of(spark, closes)).first()
    at = lambda i: T0 + dt.timedelta(seconds=700 * i)
    assert (row.max_drawdown, row.peak_ts, row.trough_ts) == (change, at(-peak), at(trough))


def test_reports_of_rising_missing_and_empty_input(spark):
    history = spark.createDataFrame([("H", 0.1)], "symbol string, close_return double")
    bars = bars_of(spark, [1.0, 1.0, 2.0], "UP").union(bars_of(spark, [None, 0.0], "NONE"))
    report = {r.symbol: tuple(r)[1:] for r in ops.risk_report(history, bars).collect()}
    assert report == {
        "H": (1, 0.1, 0.1, 0.1, None, None, None),
        "UP": (0, None, None, None, 0.0, None, None),
        "NONE": (0, None, None, None, None, None, None),
    }
    assert ops.risk_report(history.limit(0), bars.limit(0)).count() == 0


def test_beta_of_a_price_that_grows_evenly(spark):
    days = 86_400
    bars = bars_of(spark, [1.0, 2.0, 4.0, 8.0], "EVEN", days).union(bars_of(spark, [1.0, 3.0, 2.0, 9.0], "ODD", days))
    found = {r.symbol: r for r in ops.market_beta(bars).collect()}
    assert found["EVEN"].correlation is None and found["EVEN"].beta == 0
    assert found["ODD"].correlation == pytest.approx(1)


def test_scaled_prices_keep_their_correlations(spark):
    rng = random.Random(1)
    prices = {s: [rng.uniform(5, 50) for _ in range(40)] for s in ("a", "B", "c")} | {"flat": [3.0] * 40}

    def found(factor):
        bars = [bars_of(spark, [p * factor for p in values], symbol, 300) for symbol, values in prices.items()]
        rows = ops.return_correlations(bars[0].union(bars[1]).union(bars[2]).union(bars[3])).collect()
        return {(r.symbol_a, r.symbol_b): (r.n, r.correlation and round(r.correlation, 9)) for r in rows}

    assert found(1) == found(4)
    assert set(found(1)) == {("B", "a"), ("B", "c"), ("a", "c"), ("B", "flat"), ("a", "flat"), ("c", "flat")}
    assert found(1)["a", "flat"] == (39, None)
