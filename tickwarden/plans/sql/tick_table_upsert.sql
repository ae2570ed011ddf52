SELECT * FROM last_arrivals
UNION ALL
SELECT * FROM stored ANTI JOIN last_arrivals USING (symbol, quote_time)
