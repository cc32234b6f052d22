-- request_outcomes: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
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
), v AS (
    SELECT request_id, requested_at, channel, raw_id,
           CASE WHEN reason IS NULL THEN upper(raw_id) END AS series_id, reason AS reject_reason
    FROM (SELECT *, CASE WHEN raw_id IS NULL THEN 'missing'
         WHEN length(raw_id) < 1 OR length(raw_id) > 100 THEN 'length'
         WHEN regexp_full_match(raw_id, '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') THEN 'blank'
         WHEN NOT regexp_full_match(translate(raw_id, '_-', ''), '[\p{L}\p{N}]+') THEN 'characters'
    END AS reason FROM fetch_requests)
), r AS (
    SELECT DISTINCT reply_id, summary_id, attempt, replied_at, reply_text, error FROM model_replies
), routes AS (
    SELECT summary_id, requested_at, request_id, CASE WHEN NOT coalesce(json_valid(data), false) OR json_type(data) <> 'OBJECT' THEN 'invalid'
         WHEN json_exists(data, '$.series_info') AND json_exists(data, '$.observations') THEN 'series'
         ELSE 'generic' END AS route FROM summary_requests
), good AS (
    SELECT summary_id, reply_text AS summary
    FROM (SELECT *, row_number() OVER (PARTITION BY summary_id
                                       ORDER BY attempt, replied_at, reply_id) AS rn
          FROM r WHERE length(reply_text) > 0)
    WHERE rn = 1
), last AS (
    SELECT summary_id, error
    FROM (SELECT *, row_number() OVER (PARTITION BY summary_id
                                       ORDER BY attempt DESC, replied_at DESC, reply_id DESC) AS rn
          FROM r)
    WHERE rn = 1
), cnt AS (
    SELECT summary_id, count(*) AS attempts FROM r GROUP BY summary_id
), so AS (
    SELECT s.summary_id, s.requested_at, s.request_id,
           CASE WHEN s.route = 'invalid' THEN 'invalid_request'
                WHEN g.summary_id IS NOT NULL THEN 'ok'
                WHEN c.attempts IS NULL THEN 'no_reply'
                WHEN l.error IS NULL THEN 'empty_response'
                WHEN contains(lower(l.error), 'api_key') OR contains(l.error, 'API key')
                     OR contains(lower(l.error), 'invalid') THEN 'auth_error'
                ELSE 'model_error' END AS status,
           g.summary AS good_summary, l.error AS last_error,
           CAST(coalesce(c.attempts, 0) AS BIGINT) AS attempts
    FROM routes s LEFT JOIN good g USING (summary_id) LEFT JOIN last l USING (summary_id)
         LEFT JOIN cnt c USING (summary_id)
), lm AS (
    SELECT series_id, status
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC) AS rn FROM mc)
    WHERE rn = 1
), lo AS (
    SELECT series_id, status, any_ok
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC) AS rn,
                 bool_or(status = 'ok') OVER (PARTITION BY series_id) AS any_ok FROM oc)
    WHERE rn = 1
), ls AS (
    SELECT request_id, summary_id, status
    FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY requested_at DESC, summary_id DESC) AS rn
          FROM so WHERE request_id IS NOT NULL)
    WHERE rn = 1
)
SELECT v.request_id, v.series_id,
       CASE WHEN v.reject_reason IS NOT NULL THEN 'invalid_request'
            WHEN cat.series_id IS NULL THEN
                CASE WHEN lm.status IN ('upstream_error', 'bad_payload') THEN lm.status ELSE 'not_found' END
            WHEN lo.series_id IS NOT NULL AND NOT lo.any_ok THEN lo.status
            WHEN ls.summary_id IS NOT NULL AND ls.status <> 'ok' THEN ls.status
            ELSE 'ok' END AS outcome,
       CASE WHEN v.reject_reason IS NULL AND cat.series_id IS NOT NULL
                 AND NOT (lo.series_id IS NOT NULL AND NOT lo.any_ok) THEN ls.summary_id END AS summary_id
FROM v LEFT JOIN cat USING (series_id) LEFT JOIN lm USING (series_id)
     LEFT JOIN lo USING (series_id) LEFT JOIN ls USING (request_id)
