SELECT symbol, minute_start::DATE AS day, count(*) AS returns, sqrt(sum(log_return ^ 2)) AS volatility,
       sqrt(avg(sum(log_return ^ 2)) OVER (PARTITION BY symbol ORDER BY day ROWS 4 PRECEDING))
           AS rolling_volatility
FROM minute_returns GROUP BY symbol, day
