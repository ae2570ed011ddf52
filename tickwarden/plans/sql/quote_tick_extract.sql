SELECT partition_id, offset_no, position, symbol, price, timestamp, timestamp_utc, percent_change
FROM quotes
JOIN (SELECT DISTINCT timestamp, zone_name, timestamp_utc FROM shifted) USING (timestamp, zone_name)
