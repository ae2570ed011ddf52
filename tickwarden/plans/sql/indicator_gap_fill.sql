WITH grid AS (
    SELECT DISTINCT country, indicator_id, unnest(range(2004, 2025))::INTEGER AS year FROM current_values
)
SELECT grid.country, grid.indicator_id, grid.year,
       CASE WHEN low.year = grid.year THEN low.value
            ELSE low.value + (high.value - low.value) * (grid.year - low.year) / (high.year - low.year)
       END AS value,
       CASE WHEN low.year = grid.year THEN 'observed'
            WHEN low.year < high.year THEN 'interpolated' ELSE 'missing' END AS origin
FROM grid
ASOF LEFT JOIN current_values low
  ON low.country = grid.country AND low.indicator_id = grid.indicator_id AND grid.year >= low.year
ASOF LEFT JOIN current_values high
  ON high.country = grid.country AND high.indicator_id = grid.indicator_id AND grid.year <= high.year
