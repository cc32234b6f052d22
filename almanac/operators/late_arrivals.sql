-- late_arrivals: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
WITH a AS (
    SELECT DISTINCT 'series' AS kind, response_id AS id, fetched_at AS happened_at, landed_at FROM meta_responses
    UNION
    SELECT DISTINCT 'observations', response_id, fetched_at, landed_at FROM obs_responses
    UNION
    SELECT DISTINCT 'reply', reply_id, replied_at, landed_at FROM model_replies
)
SELECT kind, id, happened_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(happened_at)) / 1000000) AS BIGINT) AS delay_s
FROM a WHERE epoch_us(landed_at) - epoch_us(happened_at) > 86400000000
