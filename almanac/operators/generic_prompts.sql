-- generic_prompts: expected result, stated in DuckDB SQL over the landed tables (checked by tests).
SELECT summary_id,
       'Please provide a clear and concise summary of the following data:' || chr(10) || chr(10) ||
       data || chr(10) || chr(10) || 'Provide key insights and trends in 2-3 paragraphs.' || chr(10) AS prompt
FROM summary_requests
WHERE coalesce(json_valid(data), false) AND json_type(data) = 'OBJECT'
  AND NOT (json_exists(data, '$.series_info') AND json_exists(data, '$.observations'))
