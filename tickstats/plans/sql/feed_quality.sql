-- Per symbol and UTC day: rows, distinct bars, repeats and bars with data problems.
WITH per_bar AS (
    SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day, bar_id, count(*) AS copies,
           max(CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 1 ELSE 0 END) AS null_price,
           max(CASE WHEN NOT isfinite(open) OR NOT isfinite(high) OR NOT isfinite(low) OR NOT isfinite(close)
                         OR NOT isfinite(volume) THEN 1 ELSE 0 END) AS non_finite,
           max(CASE WHEN open = 0 OR high = 0 OR low = 0 OR close = 0 THEN 1 ELSE 0 END) AS zero_price,
           max(CASE WHEN volume = 0 THEN 1 ELSE 0 END) AS zero_volume,
           max(CASE WHEN epoch_us(ingested_at) - epoch_us(ts) > 3600000000 THEN 1 ELSE 0 END) AS late
    FROM price_bars GROUP BY 1, 2, 3
)
SELECT symbol, day, sum(copies) AS rows, count(*) AS bars, sum(copies) - count(*) AS repeated_rows,
       sum(null_price) AS null_price_bars, sum(non_finite) AS non_finite_bars, sum(zero_price) AS zero_price_bars,
       sum(zero_volume) AS zero_volume_bars, sum(late) AS late_bars
FROM per_bar GROUP BY 1, 2
