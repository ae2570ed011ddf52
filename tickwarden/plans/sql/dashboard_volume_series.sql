WITH buckets AS (
    SELECT symbol, timezone(zone_name, timezone('UTC', timestamp))::DATE AS local_date,
           time_bucket(INTERVAL 5 MINUTE, timestamp) AS bucket_start, max(day_volume) AS total
    FROM quotes WHERE day_volume >= 0 GROUP BY ALL
)
SELECT symbol, local_date, bucket_start, max(total) OVER day AS day_volume,
       day_volume - coalesce(max(total) OVER (day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS volume
FROM buckets WINDOW day AS (PARTITION BY symbol, local_date ORDER BY bucket_start)
