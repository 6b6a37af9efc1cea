-- Each document with each benchmark item of whose five-word shingles it holds half or more.
WITH texts AS (
    SELECT doc_id, item_id, is_item,
        regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark
    )
),
shingles AS (
    SELECT DISTINCT doc_id, item_id, is_item,
        unnest([words[no : no + 4] FOR no IN range(1, len(words) - 3)]) AS shingle
    FROM texts
),
items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size
    FROM shingles
    WHERE is_item
)
SELECT d.doc_id, i.item_id, CAST(count(*) AS INTEGER) AS shared_shingles,
    CAST(size AS INTEGER) AS item_shingles, count(*) / size AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE NOT d.is_item
GROUP BY d.doc_id, i.item_id, size
HAVING containment >= 0.5
