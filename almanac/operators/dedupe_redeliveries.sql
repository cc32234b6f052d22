-- dedupe_redeliveries: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
SELECT DISTINCT response_id, series_id, fetched_at, landed_at, req_limit, req_sort_order,
       http_status, body, error
FROM obs_responses
