SELECT market, minute_start, count(DISTINCT symbol) AS quoted_symbols,
       count(DISTINCT symbol) FILTER (is_anomaly) AS flagged_symbols,
       count(DISTINCT symbol) FILTER (z_score >= 3) AS up_symbols,
       count(DISTINCT symbol) FILTER (z_score <= -3) AS down_symbols
FROM scored JOIN listings USING (symbol) WHERE price IS NOT NULL
GROUP BY ALL HAVING flagged_symbols >= 2 AND 4 * flagged_symbols >= quoted_symbols
