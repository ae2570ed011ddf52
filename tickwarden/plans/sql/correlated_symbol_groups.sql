WITH RECURSIVE listed AS (SELECT * FROM minute_returns JOIN listings USING (symbol)),
links AS (
    SELECT a.symbol, b.symbol AS partner
    FROM listed a JOIN listed b USING (market, minute_start) GROUP BY market, a.symbol, b.symbol
    HAVING count(*) >= 10 AND corr(a.log_return, b.log_return) BETWEEN 0.5 AND 2
),
reached AS (
    SELECT DISTINCT symbol AS origin, symbol FROM minute_returns
    UNION
    SELECT origin, partner FROM reached JOIN links USING (symbol)
)
SELECT origin AS symbol, min(reached.symbol) AS group_symbol, count(*) AS group_size
FROM reached GROUP BY origin
