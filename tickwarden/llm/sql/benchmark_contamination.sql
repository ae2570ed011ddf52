WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, row_number() OVER (ORDER BY item_id, text), text
        FROM (SELECT DISTINCT item_id, text FROM benchmark)
    )
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
), items AS (
    SELECT id AS item, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), contained AS (
    SELECT id AS doc_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item, size
    HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
