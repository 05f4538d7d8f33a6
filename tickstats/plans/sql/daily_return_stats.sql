-- Statistics of bar-to-bar returns per symbol and UTC day.
WITH bars AS (
    SELECT DISTINCT ON (bar_id) bar_id, symbol, ts, id,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(volume) THEN volume END AS volume
    FROM price_bars
),
pairs AS (
    SELECT *, lag(open) OVER w AS p_open, lag(high) OVER w AS p_high,
           lag(low) OVER w AS p_low, lag(close) OVER w AS p_close,
           row_number() OVER w AS rn
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY ts, id NULLS FIRST, bar_id)
),
tick_returns AS (
    SELECT symbol, bar_id, ts,
           (open - p_open) / nullif(p_open, 0) AS open_return,
           (high - p_high) / nullif(p_high, 0) AS high_return,
           (low - p_low) / nullif(p_low, 0) AS low_return,
           (close - p_close) / nullif(p_close, 0) AS close_return,
           volume
    FROM pairs WHERE rn > 1
)
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n,
       avg(open_return) AS avg_open_return, avg(close_return) AS avg_close_return,
       stddev_samp(open_return) AS std_open_return, stddev_samp(close_return) AS std_close_return,
       avg(open_return) / nullif(stddev_samp(open_return), 0) AS volatility_open,
       avg(close_return) / nullif(stddev_samp(close_return), 0) AS volatility_close
FROM tick_returns GROUP BY 1, 2
