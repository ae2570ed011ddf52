SELECT market, local_clock::DATE AS local_date, count(*) AS polls, count(age) AS quoted,
       count(*) FILTER (age > 900) AS stale, 2 * stale > quoted AS is_idle
FROM (
    SELECT *, timezone(timezone, timezone('UTC', polled_at)) AS local_clock,
           list_transform(
               try(json_extract(body, '$.quoteResponse.result[*].regularMarketTime')),
               lambda time: try_cast(regexp_extract(time, '^\d+$') AS BIGINT)) AS times,
           epoch(polled_at)
               - list_max(list_filter(times, lambda time: time < epoch(DATE '2100-01-01'))) AS age
    FROM polls JOIN listings USING (symbol)
)
WHERE local_clock::TIME BETWEEN make_time(start_hour, 0, 0) AND make_time(end_hour, 0, 0)
GROUP BY market, local_date
