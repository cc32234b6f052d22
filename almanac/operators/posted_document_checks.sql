-- posted_document_checks: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
WITH s AS (
    SELECT summary_id, data FROM summary_requests
    WHERE coalesce(json_valid(data), false) AND json_type(data) = 'OBJECT'
      AND json_exists(data, '$.series_info') AND json_exists(data, '$.observations')
), c AS (
    SELECT summary_id,
           CASE WHEN json_type(data, '$.observations') = 'ARRAY'
                THEN CAST(json_array_length(data, '$.observations') AS INTEGER) END AS n_listed,
           CASE WHEN json_type(data, '$.observation_count') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(data, '$.observation_count') AS BIGINT) END AS declared_count,
           CASE WHEN json_type(data, '$.observations') = 'ARRAY'
                THEN CAST(len(list_filter(json_extract(data, '$.observations[*]'),
                                          lambda x: (x ->> '$.value') IS NULL)) AS INTEGER)
                ELSE 0 END AS null_values,
           coalesce(json_type(data, '$.series_info') = 'OBJECT'
                    AND coalesce(json_extract_string(data, '$.series_info.title'), '') <> '', false) AS has_info
    FROM s
)
SELECT summary_id, n_listed, declared_count,
       coalesce(n_listed = declared_count, false) AS count_matches, null_values, has_info
FROM c
