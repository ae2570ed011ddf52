SELECT *, row_number() OVER (PARTITION BY market ORDER BY quote_time DESC, tick_id DESC) AS recency
FROM (
    SELECT coalesce(market, '(unlisted)') AS market, tick_id, symbol, quote_time, price, z_score
    FROM scored LEFT JOIN listings USING (symbol) WHERE is_anomaly
)
