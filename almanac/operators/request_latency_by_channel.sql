-- request_latency_by_channel: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
WITH g AS (
    SELECT channel, CAST(requested_at AS DATE) AS day, elapsed_s,
           row_number() OVER (PARTITION BY channel, CAST(requested_at AS DATE) ORDER BY elapsed_s) AS rk,
           count(*) OVER (PARTITION BY channel, CAST(requested_at AS DATE)) AS n
    FROM fetch_requests
)
SELECT channel, day, max(n) AS requests,
       min(elapsed_s) FILTER (WHERE rk >= ceil(n * 0.5)) AS p50_s,
       min(elapsed_s) FILTER (WHERE rk >= ceil(n * 0.95)) AS p95_s,
       max(elapsed_s) AS max_s
FROM g GROUP BY ALL
