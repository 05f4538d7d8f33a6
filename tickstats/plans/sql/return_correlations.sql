-- Correlation of the five-minute returns of each pair of symbols.
WITH prices AS (
    SELECT symbol, epoch_us(ts) // 300000000 AS slot, list(close ORDER BY ts, id NULLS FIRST, bar_id)[-1] AS price
    FROM price_bars WHERE isfinite(close) GROUP BY ALL
),
returns AS (
    SELECT now.symbol, now.slot, (now.price - before.price) / before.price AS change
    FROM prices now JOIN prices before ON before.symbol = now.symbol AND before.slot = now.slot - 1
    WHERE before.price <> 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.slot = b.slot AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 2
