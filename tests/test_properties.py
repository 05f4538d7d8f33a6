"""Running statistics equal a brute-force recomputation, whatever the
segment width used to split the work (Hypothesis)."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickstats import operators as ops

T0 = dt.datetime(2026, 3, 2, 14, 30, 0)
values = st.integers(-10**6, 10**6).map(lambda i: i / 10**6)


def brute_force(history, live):
    """Statistics after each live row over the symbol's history and live
    rows up to it: n, then mean, sample deviation and ratio of each column."""
    out = {}
    for sym, t, o, c in live:
        rows = [(ho, hc) for hs, ho, hc in history if hs == sym]
        rows += [(lo, lc) for ls, lt, lo, lc in live if ls == sym and lt <= t]
        stats = [len(rows)]
        for i in (0, 1):
            xs = [r[i] for r in rows if r[i] is not None]
            mean = sum(xs) / len(xs) if xs else None
            std = math.sqrt(sum((x - mean) ** 2 for x in xs) / (len(xs) - 1)) if len(xs) >= 2 else None
            stats += [mean, std, (mean / std) if std else None]
        out[(sym, t)] = stats
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    data=st.data(),
    segment=st.sampled_from([5, 40, 86_400]),
)
def test_running_stats_match_brute_force(spark, data, segment):
    pool = data.draw(st.lists(values, min_size=60, max_size=60, unique=True))
    symbols = st.sampled_from(["A", "B", "C"])
    hist_syms = data.draw(st.lists(symbols, max_size=5))
    history = [(sym, pool[2 * i], pool[2 * i + 1]) for i, sym in enumerate(hist_syms)]
    keys = data.draw(st.lists(st.tuples(symbols, st.integers(0, 120)), min_size=1, max_size=20, unique=True))
    nulls = data.draw(st.lists(st.tuples(st.booleans(), st.booleans()), min_size=len(keys), max_size=len(keys)))
    live = [
        (sym, t, None if no_open else pool[10 + 2 * i], None if no_close else pool[11 + 2 * i])
        for i, ((sym, t), (no_open, no_close)) in enumerate(zip(keys, nulls))
    ]
    hist_df = spark.createDataFrame(history, "symbol string, open_return double, close_return double")
    live_df = spark.createDataFrame(
        [(s, T0 + dt.timedelta(seconds=t), o, c) for s, t, o, c in live],
        "symbol string, window_end timestamp, open_return double, close_return double",
    )
    got = {
        (r.symbol, int((r.window_end - T0).total_seconds())): [
            r.n, r.avg_open_return, r.std_open_return, r.volatility_open,
            r.avg_close_return, r.std_close_return, r.volatility_close,
        ]
        for r in ops.running_stats(hist_df, live_df, bucket_seconds=segment).collect()
    }
    expected = brute_force(history, live)
    assert set(got) == set(expected)
    for key, exp in expected.items():
        for a, e in zip(got[key], exp):
            if e is None:
                assert a is None, (key, got[key], exp)
            else:
                assert a is not None and math.isclose(a, e, rel_tol=1e-7, abs_tol=1e-9), (key, got[key], exp)
