SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS quotes,
       avg(price) AS avg_price, stddev_samp(price) * (min(price) < max(price))::INTEGER AS stddev_price
FROM shifted_windows WHERE source = 'topic' GROUP BY ALL
