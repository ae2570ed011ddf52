WITH RECURSIVE passes AS (
    SELECT symbol, date_trunc('hour', quote_time) AS hour_start, 0 AS rounds, count(*) AS size,
           list(price) AS prices
    FROM ticks WHERE price IS NOT NULL GROUP BY symbol, hour_start
    UNION ALL
    SELECT symbol, hour_start, rounds + 1, size,
           list_filter(prices, lambda price: abs(price - mean) < 3 * deviation) AS survivors
    FROM (SELECT *, list_avg(prices) AS mean, list_stddev_samp(prices) AS deviation FROM passes)
    WHERE list_min(prices) < list_max(prices) AND len(survivors) < len(prices)
)
SELECT symbol, hour_start, rounds, size - len(prices) AS removed, len(prices) AS kept,
       list_avg(prices) AS avg_price, list_stddev_samp(prices) AS stddev_price
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol, hour_start)
