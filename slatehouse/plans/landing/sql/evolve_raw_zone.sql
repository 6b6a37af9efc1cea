-- Every landed record with the fields that newer apps add.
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
),
flat AS (
    SELECT *,
        record ->> '$.id' AS id,
        record ->> '$.common.userId' AS user_id,
        record ->> '$.common.verb' AS verb,
        record ->> '$.common.object' AS object,
        record ->> '$.common.product' AS product,
        record ->> '$.common.timestamp' AS time_stamp
    FROM records
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            time_stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'
        ) THEN TRY_CAST(time_stamp AS TIMESTAMP) END AS event_time
    FROM flat
)
SELECT file_path AS source_file, position, strftime(event_time, '%Y-%m-%d') AS batch_id,
    id, user_id,
    TRY_CAST(record ->> '$.common.durationMs' AS BIGINT) AS common_durationMs,
    record ->> '$.context.device.kind' AS context_device_kind,
    record ->> '$.context.device.build' AS context_device_build,
    CASE WHEN json_type(record, '$.context.tags') = 'ARRAY'
        THEN record ->> '$.context.tags[*]'
    END AS context_tags
FROM typed
