SELECT symbol,
       CASE WHEN listed_as IS NOT NULL THEN 'misspelled' WHEN entries = 0 THEN 'unlisted'
            WHEN entries > 1 THEN 'listed_twice' WHEN ticks = 0 THEN 'never_quoted' END AS finding,
       entries, ticks, listed_as
FROM (
    SELECT symbol,
           (SELECT count(*) FROM registry_entries WHERE symbol = seen.symbol) AS entries,
           (SELECT count(*) FROM ticks WHERE symbol = seen.symbol) AS ticks,
           (SELECT CASE WHEN bool_and(symbol <> seen.symbol) THEN min(symbol) END FROM listings
            WHERE upper(trim(symbol, ' ')) = upper(trim(seen.symbol, ' '))) AS listed_as
    FROM (SELECT symbol FROM ticks UNION SELECT symbol FROM listings WHERE symbol IS NOT NULL) seen
)
WHERE finding IS NOT NULL
