-- Numeric open and close returns of the history files.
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
)
SELECT * FROM clean_history
