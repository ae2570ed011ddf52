SELECT symbol, minute_start, close_price,
       CASE WHEN count(*) OVER fast = 5 THEN avg(close_price) OVER fast END AS fast_mean,
       CASE WHEN count(*) OVER slow = 20 THEN avg(close_price) OVER slow END AS slow_mean,
       slow_mean + 3 * stddev_samp(close_price) OVER slow AS upper_band,
       slow_mean - 3 * stddev_samp(close_price) OVER slow AS lower_band
FROM closes
WINDOW fast AS (PARTITION BY symbol ORDER BY minute_start ROWS 4 PRECEDING),
       slow AS (PARTITION BY symbol ORDER BY minute_start ROWS 19 PRECEDING)
