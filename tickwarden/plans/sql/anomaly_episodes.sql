WITH marked AS (
    SELECT *, coalesce(quote_time > lag(quote_time) OVER in_order + INTERVAL 300 SECOND, true) AS begins
    FROM scored WHERE is_anomaly WINDOW in_order AS (PARTITION BY symbol ORDER BY quote_time)
)
SELECT symbol, min(quote_time) AS started_at, max(quote_time) AS ended_at, count(*) AS flags,
       min(price) AS low_price, max(price) AS high_price, max(abs(z_score)) AS peak_score
FROM (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY symbol ORDER BY quote_time) AS episode FROM marked)
GROUP BY symbol, episode
