WITH marked AS (SELECT *, received_at > quote_time + INTERVAL 60 SECOND AS is_late FROM scored)
SELECT tick_id, symbol, is_late,
       CASE WHEN NOT is_late THEN coalesce(
           min(on_time) OVER sample < max(on_time) OVER sample
           AND abs(price - avg(on_time) OVER sample) >= 3 * stddev_samp(on_time) OVER sample, false)
       END AS was_flagged,
       is_anomaly AS is_flagged
FROM (SELECT *, CASE WHEN NOT is_late THEN price END AS on_time FROM marked)
WINDOW sample AS (PARTITION BY symbol ORDER BY minute_start
                  RANGE BETWEEN CURRENT ROW AND INTERVAL 4 MINUTE FOLLOWING)
QUALIFY bool_or(is_late) OVER sample
