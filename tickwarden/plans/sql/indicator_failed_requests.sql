SELECT country, indicator_id, count(response_id) AS attempts, max(fetched_at) AS last_fetched_at,
       last(status_code ORDER BY fetched_at, response_id) AS last_status
FROM (SELECT indicator_id, unnest((SELECT list(country) FROM countries)) AS country FROM indicator_catalog)
LEFT JOIN responses USING (country, indicator_id)
GROUP BY ALL HAVING count(*) FILTER (is_valid) = 0
