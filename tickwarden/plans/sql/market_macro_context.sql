WITH counts AS (
    SELECT market, count(tick_id) AS ticks, count(*) FILTER (is_anomaly) AS flagged
    FROM markets LEFT JOIN (listings JOIN scored USING (symbol)) USING (market) GROUP BY ALL
),
latest AS (
    SELECT country, indicator_id, max(year) AS year, arg_max(value, year) AS value
    FROM current_values GROUP BY ALL
)
SELECT market, countries.country, ticks, flagged,
       gdp.year AS gdp_year, gdp.value AS gdp, cpi.year AS cpi_year, cpi.value AS cpi
FROM counts JOIN countries ON country_name = market
LEFT JOIN latest gdp ON gdp.country = countries.country AND gdp.indicator_id = 'AC.GDP.FULL.CU'
LEFT JOIN latest cpi ON cpi.country = countries.country AND cpi.indicator_id = 'PR.CPI.YEAR.PC'
