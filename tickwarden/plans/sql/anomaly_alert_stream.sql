-- DuckDB prints the shortest plain decimal for magnitudes from 1e-4 to 1e15.
SELECT symbol, timestamp, price,
       concat('Anomaly detected: ', symbol, ' at ', timestamp, ' with price ', price) AS message
FROM verdicts WHERE source = 'topic' AND is_anomaly
