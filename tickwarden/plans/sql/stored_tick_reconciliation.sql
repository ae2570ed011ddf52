WITH compared AS (
    SELECT symbol, quote_time,
           CASE WHEN archived.symbol IS NULL THEN 'stored' WHEN stored.symbol IS NULL THEN 'archived'
                WHEN stored.price IS NOT DISTINCT FROM archived.price
                     AND stored.zone_name IS NOT DISTINCT FROM archived.zone_name
                     AND stored.percent_change IS NOT DISTINCT FROM archived.percent_change THEN 'same'
                ELSE 'different' END AS finding
    FROM stored FULL JOIN last_arrivals archived USING (symbol, quote_time)
)
SELECT symbol, quote_time::DATE AS day, count(*) FILTER (finding = 'same') AS matching,
       count(*) FILTER (finding = 'different') AS differing,
       count(*) FILTER (finding = 'stored') AS only_stored,
       count(*) FILTER (finding = 'archived') AS only_archived
FROM compared GROUP BY ALL
