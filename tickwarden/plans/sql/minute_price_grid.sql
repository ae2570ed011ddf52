SELECT symbol, slot AS minute_start, arg_max(close_price, priced_at) AS price, max(priced_at) AS priced_at,
       max(CASE WHEN slot = carried.minute_start THEN ticks ELSE 0 END) AS ticks
FROM (SELECT *, minute_start + to_minutes(unnest(range(31))) AS slot FROM closes) carried
GROUP BY symbol, slot
