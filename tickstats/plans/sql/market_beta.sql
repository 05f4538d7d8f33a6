-- Beta and correlation of each symbol's daily returns with the mean return of all symbols.
WITH closes AS (
    SELECT symbol, epoch_us(ts) // 86400000000 AS day,
           list(close ORDER BY ts, id NULLS FIRST, bar_id)[-1] AS close
    FROM price_bars WHERE isfinite(close) GROUP BY ALL
),
steps AS (
    SELECT symbol, day, close, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS previous FROM closes
),
returns AS (
    SELECT symbol, day, (close - previous) / previous AS own FROM steps WHERE previous <> 0
),
paired AS (
    SELECT symbol, own, avg(own) OVER (PARTITION BY day) AS market FROM returns
)
SELECT symbol, count(*) AS n,
       CASE WHEN min(market) < max(market) THEN covar_pop(own, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM paired GROUP BY symbol
