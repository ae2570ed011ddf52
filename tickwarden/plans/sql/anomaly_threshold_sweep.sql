WITH settings AS (SELECT *, unnest([5, 15, 60]) AS window_minutes FROM ticks WHERE price IS NOT NULL),
samples AS (
    SELECT symbol, window_minutes, count(*) OVER sample AS n,
           CASE WHEN min(price) OVER sample < max(price) OVER sample
                THEN abs(price - avg(price) OVER sample) / stddev_samp(price) OVER sample END AS score
    FROM settings
    WINDOW sample AS (PARTITION BY symbol, window_minutes ORDER BY minute_start
                      RANGE BETWEEN CURRENT ROW AND to_minutes(window_minutes - 1) FOLLOWING)
)
SELECT symbol, window_minutes, threshold, count(*) AS ticks,
       count(*) FILTER ((n - 1) / sqrt(n) >= threshold) AS reachable,
       count(*) FILTER (score >= threshold) AS flagged
FROM (SELECT *, unnest([2, 3, 4]) AS threshold FROM samples) GROUP BY ALL
