WITH falls AS (
    SELECT symbol, quote_time, price, row_number() OVER in_order AS place,
           max(price) OVER in_order AS peak, 1 - price / peak AS fall
    FROM scored WHERE NOT is_anomaly AND price > 0
    WINDOW in_order AS (PARTITION BY symbol ORDER BY quote_time, tick_id)
),
troughs AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, place) = 1
)
SELECT symbol, troughs.fall AS drawdown, troughs.peak AS peak_price,
       min(falls.quote_time) FILTER (falls.price = troughs.peak) AS peak_at,
       troughs.quote_time AS trough_at,
       min(falls.quote_time) FILTER (falls.place > troughs.place AND falls.price >= troughs.peak)
           AS recovered_at
FROM troughs JOIN falls USING (symbol) GROUP BY ALL
