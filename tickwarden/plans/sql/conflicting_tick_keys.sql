SELECT symbol, quote_time, count(*) AS copies, count(DISTINCT price) AS distinct_prices,
       min(price) AS low_price, max(price) AS high_price, min(received_at) AS first_received,
       max(received_at) AS last_received, count(DISTINCT price) > 1 AS conflicting
FROM ticks GROUP BY ALL HAVING copies > 1
