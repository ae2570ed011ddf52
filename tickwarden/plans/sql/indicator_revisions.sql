WITH fetches AS (
    SELECT country, indicator_id, year, fetched_at, response_id, arg_max(value, position) AS value
    FROM observations GROUP BY ALL
),
versions AS (
    SELECT * FROM fetches
    QUALIFY value IS DISTINCT FROM
            lag(value) OVER (PARTITION BY country, indicator_id, year ORDER BY fetched_at, response_id)
)
SELECT country, indicator_id, year, (row_number() OVER in_order)::INTEGER AS version, value,
       lag(value) OVER in_order AS previous_value, fetched_at AS valid_from,
       lead(fetched_at) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY country, indicator_id, year ORDER BY fetched_at, response_id)
