-- reject_reason_counts: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
WITH v AS (
    SELECT request_id, requested_at, channel, raw_id,
           CASE WHEN reason IS NULL THEN upper(raw_id) END AS series_id, reason AS reject_reason
    FROM (SELECT *, CASE WHEN raw_id IS NULL THEN 'missing'
         WHEN length(raw_id) < 1 OR length(raw_id) > 100 THEN 'length'
         WHEN regexp_full_match(raw_id, '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') THEN 'blank'
         WHEN NOT regexp_full_match(translate(raw_id, '_-', ''), '[\p{L}\p{N}]+') THEN 'characters'
    END AS reason FROM fetch_requests)
)
SELECT CAST(requested_at AS DATE) AS day, reject_reason, count(*) AS requests
FROM v WHERE reject_reason IS NOT NULL GROUP BY ALL
