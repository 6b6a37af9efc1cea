-- The records of all readable files, with nested fields as columns.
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
    SELECT file_path, arrived_at, unnest(elements) AS record,
        CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS position
    FROM readable
)
SELECT file_path, position,
    record ->> '$.id' AS id,
    record ->> '$.common.userId' AS common_userId,
    record ->> '$.common.verb' AS common_verb,
    record ->> '$.common.object' AS common_object,
    record ->> '$.common.product' AS common_product,
    record ->> '$.common.timestamp' AS common_timestamp,
    TRY_CAST(record ->> '$.common.durationMs' AS BIGINT) AS common_durationMs,
    record ->> '$.context.device.kind' AS context_device_kind,
    record ->> '$.context.device.build' AS context_device_build,
    TRY_CAST(record -> '$.context.tags' AS VARCHAR[]) AS context_tags
FROM records
