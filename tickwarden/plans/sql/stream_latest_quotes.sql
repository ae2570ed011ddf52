SELECT symbol, timestamp, price, percent_change, count(*) OVER (PARTITION BY symbol) AS quotes
FROM quotes WHERE price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY timestamp DESC, received_at DESC, partition_id DESC, offset_no DESC, position DESC) = 1
