WITH delivered AS (
    SELECT *, max(timestamp_utc) OVER (
               ORDER BY received_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
               - INTERVAL 1 MINUTE AS watermark
    FROM shifted_windows WHERE source = 'topic'
)
SELECT symbol, window_start, count(*) AS quotes, avg(price) AS avg_price
FROM delivered WHERE watermark IS NULL OR window_start + INTERVAL 5 MINUTE > watermark GROUP BY ALL
