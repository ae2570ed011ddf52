SELECT symbol, count(*) FILTER (is_anomaly AND confirmed) AS true_positives,
       count(*) FILTER (is_anomaly AND NOT confirmed) AS false_positives,
       count(*) FILTER (NOT is_anomaly AND confirmed) AS false_negatives,
       count(*) FILTER (NOT is_anomaly AND NOT confirmed) AS true_negatives,
       avg(confirmed::INTEGER) FILTER (is_anomaly) AS precision,
       avg(is_anomaly::INTEGER) FILTER (confirmed) AS recall
FROM scored JOIN tick_labels USING (tick_id) WHERE confirmed IS NOT NULL GROUP BY ALL
