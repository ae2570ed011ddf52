SELECT partition_id, offset_no, 0 AS position,
       CASE WHEN payload_bytes = 0 THEN 'no_payload'
            WHEN text IS NULL OR NOT json_valid(text) THEN 'not_json'
            ELSE 'no_quotes' END AS reason,
       payload_bytes
FROM envelopes WHERE source = 'topic' AND coalesce(json_array_length(result), 0) = 0
UNION ALL
SELECT partition_id, offset_no, position, defect, payload_bytes
FROM typed_elements WHERE source = 'topic' AND defect IS NOT NULL
