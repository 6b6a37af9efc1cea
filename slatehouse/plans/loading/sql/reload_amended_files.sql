-- The fact table after replacing the days whose last readable uploads have the declared count.
WITH arrays AS (
    SELECT file_path, upload_no, json_extract(document, '$[*]') AS elements
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content END AS document FROM file_uploads)
    WHERE json_type(document) = 'ARRAY'
),
readable AS (
    SELECT * FROM arrays
    WHERE len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
    QUALIFY upload_no = max(upload_no) OVER (PARTITION BY file_path)
),
records AS (
    SELECT file_path, upload_no, unnest(elements) AS record,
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
winners AS (
    SELECT id, user_id, verb, object, product, event_time AS time_stamp,
        strftime(event_time, '%Y-%m-%d') AS batch_date, TIMESTAMP '2023-03-01' AS elt_created_at
    FROM typed
    WHERE id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, batch_date ORDER BY upload_no DESC, position DESC
    ) = 1
),
passed AS (
    SELECT batch_id AS batch_date
    FROM amended_manifest
    GROUP BY batch_id
    HAVING sum(expected_results) = (SELECT count(*) FROM winners w WHERE w.batch_date = batch_id)
)
SELECT * FROM winners SEMI JOIN passed USING (batch_date)
UNION ALL
SELECT * FROM fact_events ANTI JOIN passed USING (batch_date)
