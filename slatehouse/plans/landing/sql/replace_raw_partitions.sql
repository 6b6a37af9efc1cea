-- The batches of the raw zone after a delivery has replaced those that it holds.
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
),
delivery AS (
    SELECT strftime(event_time, '%Y-%m-%d') AS batch_id, id FROM typed WHERE event_time IS NOT NULL
),
zone AS (
    SELECT batch_id, id, true AS is_new FROM delivery
    UNION ALL
    SELECT batch_id, id, false FROM raw_events ANTI JOIN delivery USING (batch_id)
),
counted AS (
    SELECT batch_id, is_new, count(*) AS rows_after, count(DISTINCT id) AS distinct_ids,
        (SELECT count(*) FROM raw_events r WHERE r.batch_id IS NOT DISTINCT FROM zone.batch_id)
            AS rows_before
    FROM zone
    GROUP BY batch_id, is_new
)
SELECT batch_id,
    CASE WHEN NOT is_new THEN 'KEPT' WHEN rows_before = 0 THEN 'ADDED' ELSE 'REPLACED' END
        AS action,
    rows_before, rows_after, distinct_ids
FROM counted
