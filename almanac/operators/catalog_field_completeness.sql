-- catalog_field_completeness: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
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
), f AS (
    SELECT 'id' AS field, id AS v FROM cat UNION ALL SELECT 'title', title FROM cat
    UNION ALL SELECT 'units', units FROM cat UNION ALL SELECT 'frequency', frequency FROM cat
    UNION ALL SELECT 'seasonal_adjustment', seasonal_adjustment FROM cat
)
SELECT field, count(*) AS series, count(*) FILTER (WHERE v IS NULL) AS null_count,
       count(*) FILTER (WHERE v = '') AS empty_count,
       (count(*) - count(*) FILTER (WHERE v IS NULL) - count(*) FILTER (WHERE v = '')) / count(*) AS filled_share
FROM f GROUP BY field
