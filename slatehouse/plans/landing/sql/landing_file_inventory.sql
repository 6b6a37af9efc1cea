-- Each landed file with the batch that its name claims and what it holds.
WITH arrays AS (
    SELECT file_path, arrived_at, json_extract(document, '$[*]') AS elements
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content END AS document FROM event_files)
    WHERE json_type(document) = 'ARRAY'
),
readable AS (
    SELECT * FROM arrays
    WHERE len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
),
named AS (
    SELECT file_path, split_part(split_part(file_path, '/', -1), '_', 1) AS batch_id
    FROM event_files
)
SELECT file_path, batch_id,
    'temp_fact_events_' || replace(batch_id, '-', '_') AS staging_table,
    regexp_full_match(batch_id, '\d{4}-\d\d-\d\d')
        AND TRY_CAST(batch_id AS DATE) IS NOT NULL AS named_by_day,
    CASE WHEN elements IS NULL THEN 'UNREADABLE' WHEN len(elements) = 0 THEN 'EMPTY' ELSE 'OK' END
        AS status,
    len(elements) AS records,
    len(list_distinct(list_transform(elements, lambda e: e ->> '$.id'))) AS distinct_ids
FROM named LEFT JOIN readable USING (file_path)
