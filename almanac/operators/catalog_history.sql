-- catalog_history: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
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
), seq AS (
    SELECT *, lag(id) OVER w AS p_id, lag(title) OVER w AS p_title, lag(units) OVER w AS p_units,
           lag(frequency) OVER w AS p_frequency, lag(seasonal_adjustment) OVER w AS p_sa,
           row_number() OVER w AS k
    FROM meta_ok WINDOW w AS (PARTITION BY series_id ORDER BY fetched_at, response_id)
), starts AS (
    SELECT * FROM seq
    WHERE k = 1 OR id IS DISTINCT FROM p_id OR title IS DISTINCT FROM p_title
       OR units IS DISTINCT FROM p_units OR frequency IS DISTINCT FROM p_frequency
       OR seasonal_adjustment IS DISTINCT FROM p_sa
), ch AS (
    SELECT series_id, CAST(row_number() OVER w AS INTEGER) AS version, id, title, units, frequency,
           seasonal_adjustment, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY series_id ORDER BY fetched_at, response_id)
)
SELECT *, valid_to IS NULL AS is_current FROM ch
