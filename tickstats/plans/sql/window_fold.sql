-- The literal order-dependent fold of the bars of each 15 s window sliding by 10 s.
WITH bars AS (
    SELECT DISTINCT ON (bar_id) bar_id, symbol, ts, id,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(volume) THEN volume END AS volume
    FROM price_bars
),
expanded AS (
    SELECT b.*, (epoch_us(ts) // 10000000 - k.k) * 10000000 AS ws
    FROM bars b CROSS JOIN range(2) k(k)
),
lists AS (
    SELECT symbol, ws, count(*) AS n_ticks,
           list({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume}
                ORDER BY ts, id NULLS FIRST, bar_id) AS items
    FROM expanded WHERE epoch_us(ts) < ws + 15000000
    GROUP BY symbol, ws
),
folded AS (
    SELECT symbol, ws, n_ticks,
           list_reduce(items, lambda x, y: {
               'open': (x.close - y.close) / nullif(y.close, 0),
               'high': (x.high - y.high) / nullif(y.high, 0),
               'low': (x.low - y.low) / nullif(y.low, 0),
               'close': (x.open - y.open) / nullif(y.open, 0),
               'volume': x.volume}) AS x
    FROM lists
)
SELECT symbol, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 15000000) AS window_end, n_ticks,
       x.open AS open, x.high AS high, x.low AS low, x.close AS close, x.volume AS volume
FROM folded
