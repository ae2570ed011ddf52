SELECT symbol, day, count(*) AS ticks, count(*) FILTER (by_any) AS flagged_any,
       count(*) FILTER (by_all) AS flagged_all, count(*) FILTER (by_last) AS flagged_last,
       count(*) FILTER (by_any AND NOT by_last) AS withdrawn
FROM (
    SELECT tick_id, symbol, quote_time::DATE AS day, bool_or(is_anomaly) AS by_any,
           bool_and(is_anomaly) AS by_all, arg_max(is_anomaly, window_start) AS by_last
    FROM tick_windows GROUP BY ALL
)
GROUP BY ALL
