-- One day of the fact table after merging its raw partition.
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
)
SELECT * FROM merged WHERE batch_date = '2023-01-23'
