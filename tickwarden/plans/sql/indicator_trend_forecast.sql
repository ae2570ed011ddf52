SELECT country, indicator_id, count(*) AS years, regr_slope(value, year) AS slope,
       avg(value) + regr_slope(value, year) * (2025 - avg(year)) AS forecast,
       CASE WHEN min(value) < max(value) THEN corr(value, year) ^ 2 END AS r_squared
FROM current_values GROUP BY ALL HAVING years >= 3
