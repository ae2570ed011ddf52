SELECT market, local_date, CASE WHEN percent_change > 0 THEN 'gainer' ELSE 'loser' END AS side,
       row_number() OVER (
           PARTITION BY market, local_date, side ORDER BY abs(percent_change) DESC, symbol)::INTEGER AS place,
       symbol, percent_change
FROM closing_changes WHERE percent_change <> 0 QUALIFY place <= 3
