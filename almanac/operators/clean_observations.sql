-- clean_observations: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
WITH o AS (
    SELECT DISTINCT response_id, series_id, fetched_at, landed_at, req_limit, req_sort_order,
           http_status, body, error
    FROM obs_responses
), oc AS (
    SELECT o.*, CASE
        WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'upstream_error'
        WHEN NOT coalesce(json_valid(body), false) THEN 'bad_payload'
        WHEN json_type(body) <> 'OBJECT' THEN 'bad_payload'
        WHEN coalesce(json_type(body, '$.observations'), '') <> 'ARRAY' THEN 'bad_payload'
        ELSE 'ok' END AS status
    FROM o
), elems AS (
    SELECT response_id, series_id, fetched_at, unnest(arr) AS e,
           generate_subscripts(arr, 1) - 1 AS pos
    FROM (SELECT response_id, series_id, fetched_at, json_extract(body, '$.observations[*]') AS arr
          FROM oc WHERE status = 'ok')
), raw AS (
    SELECT response_id, series_id, fetched_at, CAST(pos AS INTEGER) AS pos,
           e ->> '$.date' AS raw_date, e ->> '$.value' AS raw_value
    FROM elems
), clean AS (
    SELECT response_id, series_id, fetched_at, pos, raw_value,
           coalesce(raw_date, '') AS date,
           CASE WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(raw_date, '%Y-%m-%d') AS DATE) END AS obs_date,
           CASE WHEN raw_value IS NULL OR raw_value = '.' THEN NULL
                WHEN regexp_full_match(regexp_replace(raw_value, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(regexp_replace(raw_value, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE)
           END AS value
    FROM raw
)
SELECT response_id, series_id, pos, date, obs_date, value FROM clean
