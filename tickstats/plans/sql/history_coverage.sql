-- Per symbol: history files, kept lines, rejects by reason and live window returns.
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
bars AS (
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
files AS (
    SELECT regexp_extract(file_path, 'returns/(.+)/[^/]*$', 1) AS symbol, count(*) AS history_files
    FROM history_lines WHERE line_no = 1 GROUP BY 1
),
reasons AS (
    SELECT symbol,
           count(*) FILTER (WHERE len(fields) = width AND open_v IS NOT NULL AND close_v IS NOT NULL) AS history_rows,
           count(*) FILTER (WHERE len(fields) <> width) AS field_count_rejects,
           count(*) FILTER (WHERE len(fields) = width AND (open_v IS NULL OR close_v IS NULL)) AS bad_number_rejects
    FROM valued GROUP BY symbol
),
windows AS (SELECT symbol, count(*) AS live_windows FROM window_returns GROUP BY symbol),
symbols AS (SELECT symbol FROM files UNION SELECT symbol FROM reasons UNION SELECT symbol FROM windows)
SELECT s.symbol, coalesce(history_files, 0) AS history_files, coalesce(history_rows, 0) AS history_rows,
       coalesce(field_count_rejects, 0) AS field_count_rejects, coalesce(bad_number_rejects, 0) AS bad_number_rejects,
       coalesce(live_windows, 0) AS live_windows
FROM symbols s LEFT JOIN files USING (symbol) LEFT JOIN reasons USING (symbol) LEFT JOIN windows USING (symbol)
