SELECT tick_id, symbol, quote_time, price, median_price,
       round(log10(price) - log10(median_price))::INTEGER AS slipped_places,
       price / pow(10, slipped_places) AS repaired_price
FROM (
    SELECT *, median(price) OVER (PARTITION BY symbol, date_trunc('hour', quote_time)) AS median_price
    FROM ticks WHERE price > 0
)
WHERE slipped_places <> 0 AND abs(repaired_price / median_price - 1) <= 0.05
