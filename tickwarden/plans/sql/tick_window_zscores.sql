SELECT tick_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, symbol,
       avg_price, stddev_price, z_score, is_anomaly
FROM tick_windows
