WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY quote_time, tick_id)
              - row_number() OVER (PARTITION BY symbol, price ORDER BY quote_time, tick_id) AS run
    FROM ticks WHERE price > 0
)
SELECT first(tick_id ORDER BY quote_time, tick_id) AS first_tick_id, symbol, price,
       min(quote_time) AS started_at, max(quote_time) AS ended_at, count(*) AS ticks
FROM marked GROUP BY symbol, price, run HAVING ended_at >= started_at + INTERVAL 120 SECOND
