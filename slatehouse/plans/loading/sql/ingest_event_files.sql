-- The fact table after merging the landed files, on the days whose row count passes.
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
winners AS (
    SELECT id, user_id, verb, object, product, event_time AS time_stamp,
        strftime(event_time, '%Y-%m-%d') AS batch_date, TIMESTAMP '2023-03-01' AS elt_created_at
    FROM typed
    WHERE id IS NOT NULL AND batch_date = split_part(split_part(file_path, '/', -1), '_', 1)
    QUALIFY row_number() OVER (
        PARTITION BY id, batch_date ORDER BY arrived_at DESC, file_path DESC, position DESC
    ) = 1
),
merged AS (
    SELECT f.* FROM fact_events f ANTI JOIN winners w USING (id, batch_date)
    UNION ALL
    SELECT w.* FROM winners w LEFT JOIN fact_events f USING (id, batch_date)
),
expected AS (
    SELECT batch_id AS batch_date, CAST(sum(expected_results) AS BIGINT) AS expected_results
    FROM batch_manifest
    GROUP BY batch_id
),
passed AS (
    SELECT batch_date
    FROM merged JOIN expected USING (batch_date)
    GROUP BY batch_date, expected_results
    HAVING count(*) = expected_results
),
published AS (
    SELECT * FROM merged SEMI JOIN passed USING (batch_date)
    UNION ALL
    SELECT * FROM fact_events ANTI JOIN passed USING (batch_date)
)
SELECT * FROM published
