-- model_latency_stats: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
WITH r AS (
    SELECT DISTINCT reply_id, model, CAST(replied_at AS DATE) AS day, latency_ms, error FROM model_replies
), g AS (
    SELECT *, row_number() OVER (PARTITION BY model, day ORDER BY latency_ms) AS rk,
           count(*) OVER (PARTITION BY model, day) AS n
    FROM r
)
SELECT model, day, max(n) AS calls,
       min(latency_ms) FILTER (WHERE rk >= ceil(n * 0.5)) AS p50_ms,
       min(latency_ms) FILTER (WHERE rk >= ceil(n * 0.95)) AS p95_ms,
       avg(latency_ms) AS mean_ms, count(error) / count(*) AS error_share
FROM g GROUP BY ALL
