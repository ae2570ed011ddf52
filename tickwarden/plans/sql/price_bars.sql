SELECT symbol, bar_minutes, time_bucket(to_minutes(bar_minutes), quote_time) AS bar_start,
       first(price ORDER BY quote_time, tick_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY quote_time, tick_id) AS close_price, count(*) AS ticks
FROM (SELECT *, unnest([1, 5, 60, 1440]) AS bar_minutes FROM ticks WHERE price > 0) GROUP BY ALL
