SELECT market, symbol, quote_time,
       timezone(timezone, timezone('UTC', quote_time))::VARCHAR AS local_time, price, percent_change
FROM stored JOIN listings USING (symbol)
WHERE quote_time >= (SELECT max(quote_time) FROM stored) - INTERVAL 72 HOUR
