-- Per symbol, losses at the low end of its past returns and the deepest fall of its stored closes.
WITH headers AS (
    SELECT file_path, len(string_split(line, ',')) AS width FROM history_lines WHERE line_no = 1
),
body AS (
    SELECT regexp_extract(l.file_path, 'returns/(.+)/[^/]*$', 1) AS symbol, l.file_path, l.line_no, l.line, h.width,
           list_transform(string_split(l.line, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS fields
    FROM history_lines l JOIN headers h USING (file_path)
    WHERE l.line_no > 1 AND NOT regexp_matches(l.line, '^\s*$')
),
valued AS (
    SELECT *, CASE WHEN nullif(fields[1], '') IS NULL THEN 0.0 WHEN regexp_matches(nullif(fields[1], ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(nullif(fields[1], '')) AS DOUBLE)) THEN TRY_CAST(trim(nullif(fields[1], '')) AS DOUBLE) END AS open_v, CASE WHEN nullif(fields[2], '') IS NULL THEN 0.0 WHEN regexp_matches(nullif(fields[2], ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(nullif(fields[2], '')) AS DOUBLE)) THEN TRY_CAST(trim(nullif(fields[2], '')) AS DOUBLE) END AS close_v FROM body
),
clean_history AS (
    SELECT symbol, file_path, line_no, open_v AS open_return, close_v AS close_return
    FROM valued WHERE len(fields) = width AND open_v IS NOT NULL AND close_v IS NOT NULL
),
ranked AS (
    SELECT symbol, close_return, count(*) OVER (PARTITION BY symbol) AS n,
           row_number() OVER (PARTITION BY symbol ORDER BY close_return) AS rank
    FROM clean_history
),
losses AS (
    SELECT symbol, count(*) AS n, max(close_return) FILTER (rank = (n + 19) // 20) AS loss_95,
           max(close_return) FILTER (rank = (n + 99) // 100) AS loss_99,
           avg(close_return) FILTER (rank <= (n + 99) // 100) AS tail_mean
    FROM ranked GROUP BY symbol
),
closes AS (
    SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts, id NULLS FIRST, bar_id) AS pos
    FROM (SELECT DISTINCT ON (bar_id) * FROM price_bars) WHERE isfinite(close) AND close > 0
),
peaks AS (
    SELECT *, max({'close': close, 'pos': pos, 'ts': ts}) OVER (PARTITION BY symbol ORDER BY pos) AS peak FROM closes
),
falls AS (
    SELECT symbol, min({'change': (close - peak.close) / peak.close, 'pos': pos, 'peak_ts': peak.ts, 'ts': ts}) AS fall
    FROM peaks GROUP BY symbol
),
symbols AS (SELECT symbol FROM price_bars UNION SELECT symbol FROM clean_history)
SELECT symbol, coalesce(n, 0) AS n, loss_95, loss_99, tail_mean, fall.change AS max_drawdown,
       CASE WHEN fall.change < 0 THEN fall.peak_ts END AS peak_ts, CASE WHEN fall.change < 0 THEN fall.ts END AS trough_ts
FROM symbols LEFT JOIN losses USING (symbol) LEFT JOIN falls USING (symbol)
