SELECT tick_id, symbol, median_price, mad,
       0.6745 * (price - median_price) / nullif(mad, 0) AS robust_score,
       coalesce(abs(robust_score) >= 3, false) AS is_anomaly
FROM ticks JOIN (
    SELECT symbol, window_start AS minute_start, median(price) AS median_price, mad(price) AS mad
    FROM tick_windows GROUP BY symbol, window_start
) USING (symbol, minute_start)
WHERE price IS NOT NULL
