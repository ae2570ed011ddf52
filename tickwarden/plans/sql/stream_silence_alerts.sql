WITH arrivals AS (SELECT DISTINCT symbol, received_at FROM archive WHERE symbol IS NOT NULL),
silences AS (
    SELECT symbol, received_at AS last_seen, received_at + INTERVAL 180 SECOND AS due_at,
           lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS resumed_at
    FROM arrivals QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > due_at
)
SELECT DISTINCT symbol, last_seen, due_at, resumed_at FROM silences JOIN listings USING (symbol)
WHERE timezone(timezone, timezone('UTC', due_at))::TIME
      BETWEEN make_time(start_hour, 0, 0) AND make_time(end_hour, 0, 0)
