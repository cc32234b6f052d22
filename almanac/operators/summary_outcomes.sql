-- summary_outcomes: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
WITH r AS (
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
)
SELECT summary_id, status, CASE WHEN status = 'ok' THEN good_summary END AS summary,
       CASE WHEN status <> 'ok' THEN last_error END AS error, attempts
FROM so
