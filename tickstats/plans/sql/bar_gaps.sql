-- Per symbol, consecutive distinct bars more than five minutes apart.
WITH bars AS (SELECT DISTINCT ON (bar_id) bar_id, symbol, ts, id FROM price_bars),
pairs AS (
    SELECT *, lag(ts) OVER (PARTITION BY symbol ORDER BY ts, id NULLS FIRST, bar_id) AS prev_ts FROM bars
)
SELECT symbol, bar_id, prev_ts AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_seconds
FROM pairs WHERE prev_ts IS NOT NULL AND epoch_us(ts) - epoch_us(prev_ts) > 300000000
