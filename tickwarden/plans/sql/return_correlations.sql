WITH listed AS (SELECT * FROM minute_returns JOIN listings USING (symbol))
SELECT market, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM listed a JOIN listed b USING (market, minute_start)
WHERE a.symbol < b.symbol GROUP BY ALL HAVING shared_minutes >= 10
