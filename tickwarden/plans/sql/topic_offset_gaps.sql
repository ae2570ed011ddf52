SELECT partition_id, lag(offset_no) OVER in_order + 1 AS first_missing, offset_no - 1 AS last_missing,
       offset_no - first_missing AS missing, lag(received_at) OVER in_order AS before_at,
       received_at AS after_at
FROM envelopes WHERE source = 'topic'
WINDOW in_order AS (PARTITION BY partition_id ORDER BY offset_no) QUALIFY missing > 0
