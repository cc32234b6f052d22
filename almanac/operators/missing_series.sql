-- missing_series: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
WITH m AS (
    SELECT DISTINCT response_id, series_id, fetched_at, landed_at, http_status, body, error
    FROM meta_responses
), mc AS (
    SELECT m.*, CASE
        WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'upstream_error'
        WHEN NOT coalesce(json_valid(body), false) THEN 'bad_payload'
        WHEN json_type(body) <> 'OBJECT' THEN 'bad_payload'
        WHEN coalesce(json_type(body, '$.seriess'), '') <> 'ARRAY' THEN 'not_found'
        WHEN json_array_length(body, '$.seriess') = 0 THEN 'not_found'
        ELSE 'ok' END AS status
    FROM m
), meta_ok AS (
    SELECT response_id, series_id, fetched_at,
           coalesce(json_extract_string(body, '$.seriess[0].id'), series_id) AS id,
           coalesce(json_extract_string(body, '$.seriess[0].title'), '') AS title,
           json_extract_string(body, '$.seriess[0].units') AS units,
           json_extract_string(body, '$.seriess[0].frequency') AS frequency,
           json_extract_string(body, '$.seriess[0].seasonal_adjustment') AS seasonal_adjustment
    FROM mc WHERE status = 'ok'
), cat AS (
    SELECT series_id, id, title, units, frequency, seasonal_adjustment, fetched_at, response_id
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id
                                       ORDER BY fetched_at DESC, response_id DESC) AS rn
          FROM meta_ok)
    WHERE rn = 1
), v AS (
    SELECT request_id, requested_at, channel, raw_id,
           CASE WHEN reason IS NULL THEN upper(raw_id) END AS series_id, reason AS reject_reason
    FROM (SELECT *, CASE WHEN raw_id IS NULL THEN 'missing'
         WHEN length(raw_id) < 1 OR length(raw_id) > 100 THEN 'length'
         WHEN regexp_full_match(raw_id, '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') THEN 'blank'
         WHEN NOT regexp_full_match(translate(raw_id, '_-', ''), '[\p{L}\p{N}]+') THEN 'characters'
    END AS reason FROM fetch_requests)
)
SELECT request_id, series_id, 'Series ''' || series_id || ''' not found' AS message
FROM v WHERE series_id IS NOT NULL AND series_id NOT IN (SELECT series_id FROM cat)
