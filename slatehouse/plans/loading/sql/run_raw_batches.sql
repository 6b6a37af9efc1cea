-- Each raw batch's counts and the outcome of its audit.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            time_stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'
        ) THEN TRY_CAST(time_stamp AS TIMESTAMP) END AS event_time
    FROM raw_events
),
winners AS (
    SELECT id, user_id, verb, object, product, event_time AS time_stamp,
        batch_date, elt_created_at
    FROM typed
    WHERE id IS NOT NULL AND event_time IS NOT NULL AND batch_date = batch_id
    QUALIFY row_number() OVER (PARTITION BY id, batch_date ORDER BY record_no DESC) = 1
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
    SELECT batch_id, count(*) AS raw_rows,
        count(*) - count(id) FILTER (event_time IS NOT NULL AND batch_date = batch_id)
            AS rejected_rows
    FROM typed
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id
),
counted AS (
    SELECT b.*,
        (SELECT count(*) FROM winners w ANTI JOIN fact_events USING (id, batch_date)
         WHERE w.batch_date = b.batch_id) AS inserted_rows,
        (SELECT count(*) FROM fact_events f SEMI JOIN winners USING (id, batch_date)
         WHERE f.batch_date = b.batch_id) AS updated_rows,
        (SELECT count(*) FROM merged m WHERE m.batch_date = b.batch_id) AS row_count,
        e.expected_results
    FROM batches b LEFT JOIN expected e ON e.batch_date = b.batch_id
)
SELECT *,
    CASE
        WHEN rejected_rows = raw_rows THEN 'EMPTY'
        WHEN row_count = expected_results THEN 'PUBLISHED'
        ELSE 'HELD'
    END AS status
FROM counted
