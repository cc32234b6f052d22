-- route_documents: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
SELECT summary_id, CASE WHEN NOT coalesce(json_valid(data), false) OR json_type(data) <> 'OBJECT' THEN 'invalid'
         WHEN json_exists(data, '$.series_info') AND json_exists(data, '$.observations') THEN 'series'
         ELSE 'generic' END AS route FROM summary_requests
