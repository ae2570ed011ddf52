WITH streamed AS (SELECT * EXCLUDE (source) FROM verdicts WHERE source = 'topic')
SELECT * FROM streamed
UNION ALL BY NAME
SELECT * FROM (SELECT symbol, price, quote_time AS timestamp, percent_change FROM stored)
ANTI JOIN streamed USING (symbol, timestamp)
