-- The files that repeat their sender's text for a batch, and override no other text's events.
WITH arrays AS (
    SELECT file_path, arrived_at, json_extract(document, '$[*]') AS elements
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content END AS document FROM event_files)
    WHERE json_type(document) = 'ARRAY'
),
readable AS (
    SELECT * FROM arrays
    WHERE len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
),
records AS (
    SELECT file_path, record ->> '$.id' AS id, record ->> '$.common.timestamp' AS sent_time
    FROM (SELECT file_path, unnest(elements) AS record FROM readable)
),
events AS (
    SELECT DISTINCT file_path, sent_time[:10] AS batch_id, id
    FROM records
    WHERE id IS NOT NULL AND TRY_CAST(sent_time AS TIMESTAMP) IS NOT NULL AND regexp_full_match(
        sent_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'
    )
),
files AS (
    SELECT file_path, arrived_at, split_part(file_path, '/', -2) AS sender,
        [split_part(split_part(file_path, '/', -1), '_', 1), md5(content)] AS text
    FROM event_files
    WHERE content IS NOT NULL
),
overriding AS (
    SELECT file_path
    FROM events JOIN files USING (file_path)
    QUALIFY text <> lag(text) OVER (PARTITION BY batch_id, id ORDER BY arrived_at, file_path)
),
repeats AS (
    SELECT file_path, sender, arrived_at,
        first_value(file_path) OVER copies AS first_path,
        first_value(arrived_at) OVER copies AS first_arrived_at
    FROM files
    WINDOW copies AS (PARTITION BY sender, text ORDER BY arrived_at, file_path)
    QUALIFY row_number() OVER copies > 1
)
SELECT * FROM repeats ANTI JOIN overriding USING (file_path)
