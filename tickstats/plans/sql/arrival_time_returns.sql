-- Sliding-window returns of the stored messages by publish time.
WITH decoded AS (
    SELECT DISTINCT ON (message_id) message_id, publish_time,
           coalesce(try(decode(data)), regexp_replace(replace(CAST(data AS VARCHAR), '\x22', '"'), '\\x[89A-Fa-f][0-9A-Fa-f]', chr(65533), 'g')) AS value
    FROM bar_messages
),
typed AS (
    SELECT message_id, publish_time, value,
           coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' AND regexp_matches(value, '^\s*\{') END, false) AS is_object
    FROM decoded
),
looked AS (
    SELECT *,
           json_type(v, '$.symbol') AS k_symbol, v ->> '$.symbol' AS t_symbol,
           json_type(v, '$.timestamp') AS k_timestamp, v ->> '$.timestamp' AS t_timestamp,
           json_type(v, '$.id') AS k_id, v ->> '$.id' AS t_id,
           json_type(v, '$.open') AS k_open, v ->> '$.open' AS t_open,
           json_type(v, '$.high') AS k_high, v ->> '$.high' AS t_high,
           json_type(v, '$.low') AS k_low, v ->> '$.low' AS t_low,
           json_type(v, '$.close') AS k_close, v ->> '$.close' AS t_close,
           json_type(v, '$.volume') AS k_volume, v ->> '$.volume' AS t_volume,
           NULL AS _end
    FROM (SELECT *, CASE WHEN is_object THEN CAST(value AS JSON) END AS v FROM typed)
),
valued AS (
    SELECT message_id, publish_time, value, is_object,
           k_symbol = 'VARCHAR' AND length(t_symbol) > 0 AS has_symbol, t_symbol AS symbol,
           publish_time AS ts,
           CASE WHEN k_open IS NULL OR k_open = 'NULL' OR (k_open = 'VARCHAR' AND t_open = '') THEN 0.0
                WHEN (k_open IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (k_open = 'VARCHAR' AND regexp_matches(t_open, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')))
                     AND isfinite(TRY_CAST(trim(t_open) AS DOUBLE)) THEN TRY_CAST(trim(t_open) AS DOUBLE) END AS open,
           CASE WHEN k_high IS NULL OR k_high = 'NULL' OR (k_high = 'VARCHAR' AND t_high = '') THEN 0.0
                WHEN (k_high IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (k_high = 'VARCHAR' AND regexp_matches(t_high, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')))
                     AND isfinite(TRY_CAST(trim(t_high) AS DOUBLE)) THEN TRY_CAST(trim(t_high) AS DOUBLE) END AS high,
           CASE WHEN k_low IS NULL OR k_low = 'NULL' OR (k_low = 'VARCHAR' AND t_low = '') THEN 0.0
                WHEN (k_low IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (k_low = 'VARCHAR' AND regexp_matches(t_low, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')))
                     AND isfinite(TRY_CAST(trim(t_low) AS DOUBLE)) THEN TRY_CAST(trim(t_low) AS DOUBLE) END AS low,
           CASE WHEN k_close IS NULL OR k_close = 'NULL' OR (k_close = 'VARCHAR' AND t_close = '') THEN 0.0
                WHEN (k_close IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (k_close = 'VARCHAR' AND regexp_matches(t_close, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')))
                     AND isfinite(TRY_CAST(trim(t_close) AS DOUBLE)) THEN TRY_CAST(trim(t_close) AS DOUBLE) END AS close,
           CASE WHEN k_volume IS NULL OR k_volume = 'NULL' OR (k_volume = 'VARCHAR' AND t_volume = '') THEN 0.0
                WHEN (k_volume IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (k_volume = 'VARCHAR' AND regexp_matches(t_volume, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')))
                     AND isfinite(TRY_CAST(trim(t_volume) AS DOUBLE)) THEN TRY_CAST(trim(t_volume) AS DOUBLE) END AS volume,
           CASE WHEN k_open IS NULL OR k_open = 'NULL' OR (k_open = 'VARCHAR' AND t_open = '') THEN true END AS _x,
           t_id AS id,
           k_open, k_high, k_low, k_close, k_volume, t_open, t_high, t_low, t_close, t_volume
    FROM looked
),
classified AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'malformed_json'
                WHEN NOT coalesce(has_symbol, false) THEN 'missing_symbol'
                WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'bad_number'
           END AS reason
    FROM valued
),
ticks AS (
    SELECT message_id, symbol, ts, open, high, low, close, volume, id FROM classified WHERE reason IS NULL
),
bars AS (SELECT message_id AS bar_id, symbol, ts, CAST(NULL AS VARCHAR) AS id, open, high, low, close, volume FROM ticks),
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
)
SELECT * FROM window_returns
