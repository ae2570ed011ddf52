SELECT coalesce(market, '(unlisted)') AS market, symbol, timestamp, timestamp_utc, price, percent_change
FROM verdicts LEFT JOIN listings USING (symbol) WHERE source = 'topic' AND is_anomaly
