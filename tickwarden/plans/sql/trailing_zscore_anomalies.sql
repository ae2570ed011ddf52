SELECT tick_id, symbol, count(*) OVER baseline AS baseline_ticks,
       CASE WHEN min(price) OVER baseline < max(price) OVER baseline
            THEN (price - avg(price) OVER baseline) / stddev_samp(price) OVER baseline END AS z_score,
       coalesce(abs(z_score) >= 3, false) AS is_anomaly
FROM ticks WHERE price IS NOT NULL
WINDOW baseline AS (PARTITION BY symbol ORDER BY quote_time
                    RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING)
