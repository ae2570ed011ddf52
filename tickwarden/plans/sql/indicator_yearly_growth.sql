SELECT now.country, now.indicator_id, now.year, now.value,
       CASE WHEN one.value > 0 THEN now.value / one.value - 1 END AS growth,
       CASE WHEN five.value > 0 AND now.value > 0 THEN pow(now.value / five.value, 0.2) - 1 END
           AS five_year_growth
FROM current_values now
LEFT JOIN current_values one
  ON (one.country, one.indicator_id, one.year + 1) = (now.country, now.indicator_id, now.year)
LEFT JOIN current_values five
  ON (five.country, five.indicator_id, five.year + 5) = (now.country, now.indicator_id, now.year)
