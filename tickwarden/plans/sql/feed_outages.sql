WITH marked AS (
    SELECT *, count(*) FILTER (status_code = 200) OVER in_order AS successes,
           lead(polled_at) OVER in_order AS next_at
    FROM polls WINDOW in_order AS (PARTITION BY symbol ORDER BY polled_at, poll_id)
)
SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, symbol,
       min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS failures,
       count(*) FILTER (status_code IS NULL) AS timeouts, count(*) FILTER (status_code = 429) AS throttled,
       last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM marked WHERE status_code IS DISTINCT FROM 200 GROUP BY symbol, successes
