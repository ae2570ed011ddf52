SELECT *, abs(price_after - price_before) < abs(price_after - price) AS reverted
FROM (
    SELECT flag.tick_id, flag.symbol, flag.price,
           last(near.price ORDER BY near.quote_time, near.tick_id)
               FILTER (near.quote_time < flag.quote_time) AS price_before,
           last(near.price ORDER BY near.quote_time, near.tick_id)
               FILTER (near.quote_time > flag.quote_time) AS price_after
    FROM scored flag JOIN ticks near
      ON near.symbol = flag.symbol AND abs(epoch(near.quote_time) - epoch(flag.quote_time)) <= 300
    WHERE flag.is_anomaly AND near.price IS NOT NULL GROUP BY ALL
)
