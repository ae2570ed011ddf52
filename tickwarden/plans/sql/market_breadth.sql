SELECT market, bucket_start, count(*) FILTER (change > 0) AS advancing,
       count(*) FILTER (change < 0) AS declining, count(*) FILTER (change = 0) AS unchanged,
       avg(change) AS mean_change
FROM (
    SELECT market, symbol, time_bucket(INTERVAL 5 MINUTE, quote_time) AS bucket_start,
           last(percent_change ORDER BY quote_time, tick_id) AS change
    FROM ticks JOIN listings USING (symbol) WHERE percent_change IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
