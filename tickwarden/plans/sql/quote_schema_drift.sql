WITH objects AS (
    SELECT received_at::DATE AS received_day, quote, count(*) OVER (PARTITION BY received_day) AS total
    FROM elements WHERE source = 'topic' AND json_type(quote) = 'OBJECT'
),
fields AS (
    SELECT received_day, total, field, lower(json_type(quote -> field)) AS kind
    FROM (SELECT *, unnest(json_keys(quote)) AS field FROM objects)
)
SELECT received_day, field,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
       count(*) AS quotes, count(*) / max(total) AS share,
       field IN ('symbol', 'regularMarketPrice', 'regularMarketTime', 'exchangeTimezoneName',
                 'regularMarketChangePercent') AS declared
FROM fields GROUP BY ALL
