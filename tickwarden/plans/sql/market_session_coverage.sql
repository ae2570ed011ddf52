WITH clocked AS (
    SELECT market, symbol, start_hour * 3600 AS opens, end_hour * 3600 AS closes,
           timezone(timezone, timezone('UTC', polled_at)) AS local_time,
           epoch(local_time::TIME) AS second, second BETWEEN opens AND closes AS is_open
    FROM polls JOIN listings USING (symbol)
),
gaps AS (
    SELECT *, second - lag(second, 1, opens) OVER (
               PARTITION BY market, symbol, local_time::DATE, is_open ORDER BY second) AS gap
    FROM clocked
)
SELECT market, symbol, local_time::DATE AS local_date, count(*) FILTER (is_open) AS open_polls,
       count(*) FILTER (NOT is_open) AS closed_polls,
       greatest(closes - opens, 0) // 60
           - count(DISTINCT floor(second / 60)) FILTER (is_open AND second < closes) AS missed_minutes,
       CASE WHEN opens <= closes THEN greatest(
           max(gap) FILTER (is_open), closes - coalesce(max(second) FILTER (is_open), opens))
       END AS longest_gap_seconds
FROM gaps GROUP BY market, symbol, local_date, opens, closes
