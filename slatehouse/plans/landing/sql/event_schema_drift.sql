-- The leaf fields of all records at any depth, counted by day of arrival and JSON type.
WITH RECURSIVE arrays AS (
    SELECT file_path, arrived_at, json_extract(document, '$[*]') AS elements
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content END AS document FROM event_files)
    WHERE json_type(document) = 'ARRAY'
),
readable AS (
    SELECT * FROM arrays
    WHERE len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
),
records AS (
    SELECT file_path, arrived_at, unnest(elements) AS record,
        CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS position
    FROM readable
),
fields AS (
    SELECT file_path, arrived_at, CAST(NULL AS VARCHAR) AS column_name, record AS content
    FROM records
    UNION ALL
    SELECT file_path, arrived_at, concat_ws('_', column_name, entry.key), entry.value
    FROM (SELECT * FROM fields WHERE json_type(content) = 'OBJECT'), json_each(content) AS entry
)
SELECT CAST(arrived_at AS DATE) AS arrival_date, column_name,
    CASE coalesce(json_type(content), 'NULL')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_type,
    count(*) AS leaf_count,
    count(DISTINCT file_path) AS file_count,
    column_name IN (
        'id', 'common_userId', 'common_verb', 'common_object', 'common_product', 'common_timestamp'
    ) AS is_known
FROM fields
WHERE json_type(content) IS DISTINCT FROM 'OBJECT'
GROUP BY ALL
