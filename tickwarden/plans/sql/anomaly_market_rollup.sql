SELECT CASE grouping(market, local_date, symbol)
            WHEN 0 THEN 'symbol' WHEN 1 THEN 'day' WHEN 3 THEN 'market' ELSE 'total' END AS level,
       market, local_date, symbol, count(*) AS ticks, count(*) FILTER (is_anomaly) AS flagged,
       count(DISTINCT symbol) FILTER (is_anomaly) AS flagged_symbols,
       avg(is_anomaly::INTEGER) AS anomaly_rate
FROM (
    SELECT *, timezone(timezone, timezone('UTC', quote_time))::DATE AS local_date
    FROM scored JOIN listings USING (symbol)
)
GROUP BY ROLLUP (market, local_date, symbol) HAVING count(*) > 0
