-- Minute, hour and day bars per symbol, each straight from the distinct bars.
WITH bars AS (
    SELECT DISTINCT ON (bar_id) bar_id, symbol, ts, id,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(volume) THEN volume END AS volume
    FROM price_bars
),
resolutions(resolution, width) AS (VALUES ('minute', 60000000), ('hour', 3600000000), ('day', 86400000000)),
placed AS (
    SELECT bars.*, resolution, make_timestamptz(epoch_us(ts) // width * width) AS bucket_start
    FROM bars CROSS JOIN resolutions
)
SELECT symbol, resolution, bucket_start, count(*) AS n_bars,
       (list(open ORDER BY ts, id NULLS FIRST, bar_id) FILTER (open IS NOT NULL))[1] AS open,
       max(high) AS high, min(low) AS low,
       (list(close ORDER BY ts, id NULLS FIRST, bar_id) FILTER (close IS NOT NULL))[-1] AS close,
       sum(volume) AS volume
FROM placed GROUP BY symbol, resolution, bucket_start
