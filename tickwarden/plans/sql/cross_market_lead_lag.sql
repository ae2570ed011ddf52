WITH moves AS (SELECT market, local_date, median(percent_change) AS move FROM closing_changes GROUP BY ALL)
SELECT a.market AS leader, b.market AS follower, (b.local_date - a.local_date)::INTEGER AS lag_days,
       count(*) AS days,
       CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END
           AS correlation
FROM moves a JOIN moves b ON a.market <> b.market AND b.local_date - a.local_date IN (0, 1)
GROUP BY ALL HAVING days >= 3
