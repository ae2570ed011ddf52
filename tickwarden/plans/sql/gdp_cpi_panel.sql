WITH panel AS (
    SELECT country, year, max(value) FILTER (indicator_id = 'AC.GDP.FULL.CU') AS gdp,
           max(value) FILTER (indicator_id = 'PR.CPI.YEAR.PC') AS cpi
    FROM (SELECT country, unnest(range(2004, 2025))::INTEGER AS year FROM countries)
    LEFT JOIN current_values USING (country, year) GROUP BY ALL
)
SELECT * EXCLUDE (factor), nullif(product(factor) OVER (PARTITION BY country ORDER BY year), 0) AS price_level,
       gdp / price_level AS real_gdp
FROM (SELECT *, CASE WHEN year = 2004 THEN 1 WHEN cpi > -100 THEN 1 + cpi / 100 ELSE 0 END AS factor FROM panel)
