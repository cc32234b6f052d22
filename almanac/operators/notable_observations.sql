-- notable_observations: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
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
), pts AS (
    SELECT series_id, obs_date, response_id, fetched_at, value
    FROM (SELECT *, row_number() OVER (PARTITION BY response_id, obs_date ORDER BY pos DESC) AS rn
          FROM clean WHERE obs_date IS NOT NULL)
    WHERE rn = 1
), hist AS (
    SELECT series_id, obs_date, value, fetched_at, response_id, fetch_count
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, obs_date
                                       ORDER BY fetched_at DESC, response_id DESC) AS rn,
                 count(*) OVER (PARTITION BY series_id, obs_date) AS fetch_count
          FROM pts)
    WHERE rn = 1
), win AS (
    SELECT series_id, obs_date, value
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS rn FROM hist)
    WHERE rn <= 10
), m AS (
    SELECT *, value - last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY obs_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS move
    FROM win
), s AS (
    SELECT *, max(value) OVER w AS mx, min(value) OVER w AS mn, max(abs(move)) OVER w AS big,
           avg(value) OVER w AS mean, stddev_samp(value) OVER w AS sd
    FROM m WINDOW w AS (PARTITION BY series_id)
), d AS (
    SELECT *, max(CASE WHEN value = mx THEN obs_date END) OVER w AS hi_d,
           max(CASE WHEN value = mn THEN obs_date END) OVER w AS lo_d,
           max(CASE WHEN abs(move) = big THEN obs_date END) OVER w AS mv_d
    FROM s WINDOW w AS (PARTITION BY series_id)
)
SELECT series_id, obs_date, value, move,
       coalesce(obs_date = hi_d, false) AS is_high, coalesce(obs_date = lo_d, false) AS is_low,
       coalesce(obs_date = mv_d, false) AS is_largest_move,
       coalesce(sd > 0 AND abs(value - mean) >= 2.0 * sd, false) AS is_outlier,
       value IS NULL AS is_missing
FROM d
