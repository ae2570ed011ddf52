SELECT symbol, zone_name, count(*) AS ticks, min(received_at) AS first_received,
       max(received_at) AS last_received, coalesce(zone_name, '') IN (FROM known_zones) AS is_known
FROM ticks SEMI JOIN listings USING (symbol)
WHERE NOT EXISTS (FROM listings WHERE symbol = ticks.symbol AND timezone = ticks.zone_name)
GROUP BY symbol, zone_name
