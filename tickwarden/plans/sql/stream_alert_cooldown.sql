WITH RECURSIVE flags AS (
    SELECT tick_id, symbol, quote_time, price,
           row_number() OVER (PARTITION BY symbol ORDER BY quote_time, tick_id) AS step
    FROM scored WHERE is_anomaly
),
walk AS (
    SELECT symbol, step, tick_id AS sent_id, quote_time AS sent_at FROM flags WHERE step = 1
    UNION ALL
    SELECT flags.symbol, flags.step, if(quote_time >= sent_at + INTERVAL 300 SECOND, tick_id, sent_id),
           if(quote_time >= sent_at + INTERVAL 300 SECOND, quote_time, sent_at)
    FROM walk JOIN flags ON flags.symbol = walk.symbol AND flags.step = walk.step + 1
)
SELECT tick_id, flags.symbol, quote_time, price, count(*) - 1 AS held_back
FROM walk JOIN flags ON tick_id = sent_id GROUP BY ALL
