-- Per-symbol population skewness and excess kurtosis of cleaned history.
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
means AS (SELECT symbol, avg(open_return) AS mo, avg(close_return) AS mc FROM clean_history GROUP BY symbol),
moments AS (
    SELECT c.symbol, count(*) AS n,
           avg(power(open_return - mo, 2)) AS o2, avg(power(open_return - mo, 3)) AS o3, avg(power(open_return - mo, 4)) AS o4,
           avg(power(close_return - mc, 2)) AS c2, avg(power(close_return - mc, 3)) AS c3, avg(power(close_return - mc, 4)) AS c4
    FROM clean_history c JOIN means m USING (symbol) GROUP BY c.symbol
)
SELECT symbol, n,
       CASE WHEN o2 > 0 THEN o3 / power(o2, 1.5) END AS skewness_open,
       CASE WHEN c2 > 0 THEN c3 / power(c2, 1.5) END AS skewness_close,
       CASE WHEN o2 > 0 THEN o4 / (o2 * o2) - 3 END AS kurtosis_open,
       CASE WHEN c2 > 0 THEN c4 / (c2 * c2) - 3 END AS kurtosis_close
FROM moments
