WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY indicator_id, year ORDER BY value DESC, country)::INTEGER AS place
    FROM current_values SEMI JOIN countries USING (country)
)
SELECT now.indicator_id, now.year, now.place, now.country, now.value, earlier.place AS previous_place
FROM ranked now LEFT JOIN ranked earlier
  ON (earlier.country, earlier.indicator_id, earlier.year + 1) = (now.country, now.indicator_id, now.year)
WHERE now.place <= 5
