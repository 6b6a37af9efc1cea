-- Each batch's outcome when the load stops at the first batch with a malformed time.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            time_stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'
        ) THEN TRY_CAST(time_stamp AS TIMESTAMP) END AS event_time
    FROM raw_events
),
failure AS (
    SELECT min(batch_id) AS failed FROM typed WHERE time_stamp IS NOT NULL AND event_time IS NULL
),
winners AS (
    SELECT id, user_id, verb, object, product, event_time AS time_stamp,
        batch_id AS batch_date, elt_created_at
    FROM typed
    WHERE id IS NOT NULL AND event_time IS NOT NULL AND batch_id IS NOT NULL
        AND coalesce(batch_id < (SELECT failed FROM failure), true)
    QUALIFY row_number() OVER (PARTITION BY id, batch_id ORDER BY record_no DESC) = 1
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
batches AS (
    SELECT batch_id,
        (SELECT count(*) FROM fact_events f WHERE f.batch_date = batch_id) AS stored_rows,
        (SELECT count(*) FROM merged m WHERE m.batch_date = batch_id) AS merged_rows
    FROM (SELECT DISTINCT batch_id FROM raw_events WHERE batch_id IS NOT NULL)
)
SELECT batch_id,
    CASE
        WHEN batch_id = failed THEN 'FAILED'
        WHEN batch_id > failed THEN 'NOT_RUN'
        WHEN merged_rows = expected_results THEN 'PUBLISHED'
        ELSE 'HELD'
    END AS status,
    CASE WHEN status = 'PUBLISHED' THEN merged_rows ELSE stored_rows END AS published_rows
FROM (SELECT *, (SELECT failed FROM failure) AS failed FROM batches)
LEFT JOIN expected ON batch_date = batch_id
