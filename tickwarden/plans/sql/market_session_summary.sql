WITH in_session AS (
    SELECT *, timezone(timezone, timezone('UTC', quote_time)) AS local_time,
           local_time::DATE AS session_date,
           lead(epoch(quote_time), 1, epoch(quote_time)) OVER (
               PARTITION BY market, symbol, session_date ORDER BY quote_time, tick_id)
               - epoch(quote_time) AS weight
    FROM ticks JOIN listings USING (symbol)
    WHERE price > 0 AND local_time::TIME BETWEEN make_time(start_hour, 0, 0) AND make_time(end_hour, 0, 0)
),
sessions AS (
    SELECT market, symbol, session_date, count(*) AS ticks,
           first(price ORDER BY quote_time, tick_id) AS open_price,
           last(price ORDER BY quote_time, tick_id) AS close_price,
           sum(price * weight) / nullif(sum(weight), 0) AS time_weighted_price
    FROM in_session GROUP BY ALL
)
SELECT *, open_price / lag(close_price) OVER by_date - 1 AS overnight_gap,
       close_price / lag(close_price) OVER by_date - 1 AS daily_return
FROM sessions WINDOW by_date AS (PARTITION BY market, symbol ORDER BY session_date)
