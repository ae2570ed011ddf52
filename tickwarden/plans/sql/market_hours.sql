SELECT market, poll_id, symbol, polled_at, strftime(local_clock, '%Y-%m-%d %H:%M:%S') AS local_time,
       local_clock::TIME BETWEEN make_time(start_hour, 0, 0) AND make_time(end_hour, 0, 0) AS is_open
FROM (
    SELECT *, timezone(timezone, timezone('UTC', polled_at)) AS local_clock
    FROM polls JOIN listings USING (symbol)
)
