SELECT logged_at::DATE AS log_day,
       coalesce(application, '') AS application,
       coalesce(error_source, '') AS error_source,
       regexp_replace(coalesce(error_message, ''), '[0-9]+', '#', 'g') AS pattern,
       count(*) AS n_errors,
       count(*) FILTER (trim(query_text, ' ') <> '') AS n_with_query,
       min(logged_at) AS first_at,
       max(logged_at) AS last_at
FROM error_log
GROUP BY 1, 2, 3, 4
