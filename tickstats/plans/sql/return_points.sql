-- Window returns as points: measurement per symbol, finite fields only.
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
members AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, ws ORDER BY ts, id NULLS FIRST, bar_id) AS pos,
           count(*) OVER (PARTITION BY symbol, ws) AS cnt
    FROM expanded WHERE epoch_us(ts) < ws + 15000000
),
ends AS (
    SELECT symbol, ws, max(cnt) AS n_ticks,
           max(CASE WHEN pos = 1 THEN open END) AS f_open, max(CASE WHEN pos = cnt THEN open END) AS l_open,
           max(CASE WHEN pos = 1 THEN high END) AS f_high, max(CASE WHEN pos = cnt THEN high END) AS l_high,
           max(CASE WHEN pos = 1 THEN low END) AS f_low, max(CASE WHEN pos = cnt THEN low END) AS l_low,
           max(CASE WHEN pos = 1 THEN close END) AS f_close, max(CASE WHEN pos = cnt THEN close END) AS l_close,
           max(CASE WHEN pos = cnt THEN volume END) AS l_volume
    FROM members GROUP BY symbol, ws
),
window_returns AS (
    SELECT symbol, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 15000000) AS window_end,
           n_ticks,
           (l_open - f_open) / nullif(f_open, 0) AS open_return,
           (l_high - f_high) / nullif(f_high, 0) AS high_return,
           (l_low - f_low) / nullif(f_low, 0) AS low_return,
           (l_close - f_close) / nullif(f_close, 0) AS close_return,
           l_volume AS volume
    FROM ends WHERE n_ticks >= 2
),
pts AS (
    SELECT window_end AS time, 'time_series' || symbol AS measurement, MAP {'tag': 'return'} AS tags,
           map_from_entries(list_filter([
               {'key': 'open', 'value': open_return}, {'key': 'close', 'value': close_return},
               {'key': 'high', 'value': high_return}, {'key': 'low', 'value': low_return},
               {'key': 'volume', 'value': volume}], lambda e: e.value IS NOT NULL AND isfinite(e.value))) AS fields
    FROM window_returns
)
SELECT * FROM pts WHERE cardinality(fields) > 0
