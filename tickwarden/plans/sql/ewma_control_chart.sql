WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY minute_start) AS step FROM closes
),
chart AS (
    SELECT symbol, step, minute_start, close_price AS mean, 0::DOUBLE AS variance, false AS is_anomaly
    FROM numbered WHERE step = 1
    UNION ALL
    SELECT next.symbol, next.step, next.minute_start, mean + 0.1 * (close_price - mean),
           0.9 * (variance + 0.1 * (close_price - mean) ^ 2),
           variance > 0 AND abs(close_price - mean) >= 3 * sqrt(variance)
    FROM chart JOIN numbered next ON next.symbol = chart.symbol AND next.step = chart.step + 1
)
SELECT symbol, minute_start, mean AS ewma_price, sqrt(variance) AS ewma_stddev, is_anomaly FROM chart
