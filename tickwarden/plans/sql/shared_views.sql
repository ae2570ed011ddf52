-- Definitions shared by the statements in this folder. All times are zoneless UTC readings.
WITH
known_zones AS (
    SELECT name AS zone_name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%'
      AND (length(name) <> 3 OR name IN (
          'CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROK', 'UCT', 'UTC', 'WET'))
),
registry_entries AS (
    SELECT market, timezone, start_hour, end_hour, unnest(indices) AS symbol FROM markets
),
listings AS (SELECT DISTINCT * FROM registry_entries),

-- Polls
polls AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(polled_at)) AS polled_at) FROM quote_polls
),
gated_polls AS (
    SELECT * FROM polls JOIN registry_entries USING (symbol)
    WHERE timezone(timezone, timezone('UTC', polled_at))::TIME
          BETWEEN make_time(start_hour, 0, 0) AND make_time(end_hour, 0, 0)
),

-- Quotes, from the topic and from the gated polls
envelopes AS (
    SELECT *, CASE WHEN json_valid(text) THEN json_extract(text, '$.quoteResponse.result') END AS result
    FROM (
        SELECT 'topic' AS source, partition_id, offset_no,
               make_timestamp(epoch_us(received_at)) AS received_at,
               coalesce(octet_length(payload), 0) AS payload_bytes, try(decode(payload)) AS text
        FROM quote_messages
        UNION ALL BY NAME
        SELECT 'feed' AS source, body AS text FROM gated_polls
    )
),
elements AS (
    SELECT * EXCLUDE (text, result), unnest(json_extract(result, '$[*]')) AS quote,
           generate_subscripts(json_extract(result, '$[*]'), 1)::INTEGER AS position
    FROM envelopes
),
typed_elements AS (
    SELECT *, quote ->> 'symbol' AS symbol, quote ->> 'exchangeTimezoneName' AS zone_name,
           try_cast(regexp_extract(quote -> 'regularMarketTime', '^\d+$') AS BIGINT) AS seconds,
           try_cast(regexp_extract(quote -> 'regularMarketVolume', '^\d+$') AS BIGINT) AS day_volume,
           try_cast((quote -> 'regularMarketPrice')::VARCHAR AS DOUBLE) AS raw_price,
           try_cast((quote -> 'regularMarketChangePercent')::VARCHAR AS DOUBLE) AS raw_change,
           try_cast((quote -> 'regularMarketPreviousClose')::VARCHAR AS DOUBLE) AS previous_close,
           CASE WHEN symbol IS NULL THEN 'no_symbol'
                WHEN seconds IS NULL OR seconds >= epoch(DATE '2100-01-01') THEN 'bad_time'
                WHEN coalesce(zone_name, '') NOT IN (FROM known_zones) THEN 'bad_zone'
           END AS defect
    FROM elements
),
all_quotes AS (
    SELECT * EXCLUDE (quote), make_timestamp(CASE WHEN defect IS NULL THEN seconds END * 1000000) AS timestamp,
           CASE WHEN isfinite(raw_price) THEN raw_price END AS price,
           CASE WHEN isfinite(raw_change) THEN raw_change END AS percent_change
    FROM typed_elements WHERE defect IS NULL
),
quotes AS (SELECT * FROM all_quotes WHERE source = 'topic'),

-- Archived ticks
archive AS (
    SELECT * REPLACE (make_timestamp(epoch_us(quote_time)) AS quote_time,
                      make_timestamp(epoch_us(received_at)) AS received_at)
    FROM tick_archive
),
stored AS (SELECT * REPLACE (make_timestamp(epoch_us(quote_time)) AS quote_time) FROM stored_ticks),
ticks AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price,
                      CASE WHEN isfinite(percent_change) THEN percent_change END AS percent_change),
           date_trunc('minute', quote_time) AS minute_start
    FROM archive WHERE symbol IS NOT NULL AND quote_time IS NOT NULL
),
last_arrivals AS (
    SELECT symbol, quote_time, price, zone_name, percent_change
    FROM archive WHERE symbol IS NOT NULL AND quote_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_time ORDER BY received_at DESC, tick_id DESC) = 1
),
tick_windows AS (
    SELECT *, (price - avg_price) / nullif(stddev_price, 0) AS z_score,
           coalesce(abs(z_score) >= 3, false) AS is_anomaly
    FROM (
        SELECT *, avg(price) OVER sample AS avg_price,
               stddev_samp(price) OVER sample * (min(price) OVER sample < max(price) OVER sample)::INTEGER
                   AS stddev_price
        FROM (SELECT *, minute_start - to_minutes(unnest(range(5))) AS window_start FROM ticks)
        WINDOW sample AS (PARTITION BY symbol, window_start)
    )
),
scored AS (SELECT * FROM tick_windows WHERE window_start = minute_start),
closes AS (
    SELECT symbol, minute_start, last(price ORDER BY quote_time, tick_id) AS close_price,
           max(quote_time) AS priced_at, count(*) AS ticks
    FROM ticks WHERE price > 0 GROUP BY ALL
),
minute_returns AS (
    SELECT later.symbol, later.minute_start, ln(later.close_price / earlier.close_price) AS log_return
    FROM closes later JOIN closes earlier
      ON later.symbol = earlier.symbol AND later.minute_start = earlier.minute_start + INTERVAL 1 MINUTE
    WHERE abs(log_return) <= 0.005
),
closing_changes AS (
    SELECT market, timezone(timezone, timezone('UTC', quote_time))::DATE AS local_date, symbol,
           last(percent_change ORDER BY quote_time, tick_id) AS percent_change
    FROM ticks JOIN listings USING (symbol) WHERE percent_change IS NOT NULL GROUP BY ALL
),

-- The detector on the shifted clock. An ambiguous reading takes the offset of three hours earlier.
shifted AS (
    SELECT *, timezone(zone_name, timestamp - INTERVAL 3 HOUR) + INTERVAL 3 HOUR AS at_old_offset,
           timezone('UTC', CASE WHEN timezone(zone_name, at_old_offset) = timestamp THEN at_old_offset
                                ELSE timezone(zone_name, timestamp) END) AS timestamp_utc
    FROM (
        SELECT source, received_at, symbol, price, timestamp, percent_change, zone_name FROM all_quotes
        UNION ALL
        SELECT 'archive', received_at, symbol, price, quote_time, percent_change, zone_name
        FROM ticks SEMI JOIN known_zones USING (zone_name)
    )
),
shifted_windows AS (
    SELECT *, coalesce(min(price) OVER sample < max(price) OVER sample
                       AND abs(price - avg(price) OVER sample) >= 3 * stddev_samp(price) OVER sample,
                       false) AS is_anomaly
    FROM (
        SELECT *, date_trunc('minute', timestamp_utc) - to_minutes(unnest(range(5))) AS window_start
        FROM shifted
    )
    WINDOW sample AS (PARTITION BY source, symbol, window_start)
),
verdicts AS (
    SELECT source, symbol, price, timestamp, timestamp_utc, percent_change, is_anomaly
    FROM shifted_windows WHERE window_start = date_trunc('minute', timestamp_utc)
    QUALIFY row_number() OVER (
        PARTITION BY source, symbol, timestamp
        ORDER BY timestamp_utc DESC, price DESC NULLS LAST, percent_change DESC NULLS LAST) = 1
),

-- Indicators
responses AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           CASE WHEN status_code = 200 AND json_valid(body) THEN json_array_length(body) >= 2
                ELSE false END AS is_valid
    FROM indicator_responses
),
observations AS (
    SELECT * EXCLUDE (entry), entry ->> 'date' AS date,
           try_cast(regexp_extract(date, '^\d{4}$') AS INTEGER) AS year,
           try_cast((entry -> 'value')::VARCHAR AS DOUBLE) AS value
    FROM (
        SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
        FROM (
            SELECT * EXCLUDE (body), CASE WHEN is_valid THEN json_extract(body, '$[1][*]') END AS entries
            FROM responses
        )
    )
    WHERE year BETWEEN 2004 AND 2024 AND isfinite(value)
),
current_values AS (
    SELECT country, indicator_id, year, value, fetched_at FROM observations
    QUALIFY row_number() OVER (
        PARTITION BY country, indicator_id, year
        ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
