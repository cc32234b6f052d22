-- answer_fetch_requests: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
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
), o AS (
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
), v AS (
    SELECT request_id, requested_at, channel, raw_id,
           CASE WHEN reason IS NULL THEN upper(raw_id) END AS series_id, reason AS reject_reason
    FROM (SELECT *, CASE WHEN raw_id IS NULL THEN 'missing'
         WHEN length(raw_id) < 1 OR length(raw_id) > 100 THEN 'length'
         WHEN regexp_full_match(raw_id, '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') THEN 'blank'
         WHEN NOT regexp_full_match(translate(raw_id, '_-', ''), '[\p{L}\p{N}]+') THEN 'characters'
    END AS reason FROM fetch_requests)
), ids AS (
    SELECT DISTINCT series_id FROM v WHERE series_id IS NOT NULL
), found AS (
    SELECT cat.* FROM cat JOIN ids USING (series_id)
), ranked AS (
    SELECT series_id, strftime(obs_date, '%Y-%m-%d') AS date, value,
           row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS rn
    FROM hist WHERE series_id IN (SELECT series_id FROM found)
), nested AS (
    SELECT series_id, list({'date': date, 'value': value} ORDER BY rn) AS observations
    FROM ranked WHERE rn <= 100 GROUP BY series_id
), docs AS (
    SELECT f.series_id,
           {'id': f.id, 'title': f.title, 'units': f.units, 'frequency': f.frequency,
            'seasonal_adjustment': f.seasonal_adjustment} AS series_info,
           coalesce(n.observations, []) AS observations,
           CAST(coalesce(len(n.observations), 0) AS BIGINT) AS observation_count
    FROM found f LEFT JOIN nested n USING (series_id)
)
SELECT v.request_id, v.series_id,
       CASE WHEN v.reject_reason IS NOT NULL THEN 'invalid_request'
            WHEN d.series_id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       CASE WHEN v.reject_reason IS NOT NULL THEN v.reject_reason
            WHEN d.series_id IS NULL THEN 'Series ''' || v.series_id || ''' not found' END AS error,
       d.series_info, d.observations, d.observation_count
FROM v LEFT JOIN docs d USING (series_id)
