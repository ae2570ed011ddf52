WITH both_clocks AS (
    SELECT *, timezone(zone_name, quote_time - INTERVAL 3 HOUR) + INTERVAL 3 HOUR AS at_old_offset,
           epoch(quote_time) AS true_time,
           epoch(CASE WHEN timezone(zone_name, at_old_offset) = quote_time THEN at_old_offset
                      ELSE timezone(zone_name, quote_time) END) AS shifted_time
    FROM archive SEMI JOIN known_zones USING (zone_name) WHERE quote_time IS NOT NULL
),
behind AS (
    SELECT *, max(true_time) OVER earlier - true_time AS true_lag,
           max(shifted_time) OVER earlier - shifted_time AS shifted_lag
    FROM both_clocks
    WINDOW earlier AS (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT zone_name, received_at::DATE AS received_day, count(*) AS ticks,
       count(*) FILTER (true_lag > 60) AS late_true, count(*) FILTER (shifted_lag > 60) AS late_shifted
FROM behind GROUP BY ALL
