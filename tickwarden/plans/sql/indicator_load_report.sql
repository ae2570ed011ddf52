SELECT country, indicator_id, coalesce(kept, 0) AS appended,
       (coalesce(entries, 0) - appended)::BIGINT AS dropped, entries IS NULL AS failed,
       CASE WHEN failed THEN 'Failed to fetch new data for ' || country || ', ' || indicator_id END AS message
FROM (SELECT indicator_id, unnest((SELECT list(country) FROM countries)) AS country FROM indicator_catalog)
LEFT JOIN (
    SELECT country, indicator_id, sum(CASE WHEN is_valid THEN json_array_length(body, '$[1]') END) AS entries
    FROM responses GROUP BY ALL
) USING (country, indicator_id)
LEFT JOIN (SELECT country, indicator_id, count(*) AS kept FROM observations GROUP BY ALL)
    USING (country, indicator_id)
