-- The first usable delivery of each id on each day.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            time_stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'
        ) THEN TRY_CAST(time_stamp AS TIMESTAMP) END AS event_time
    FROM raw_events
)
SELECT id, strftime(event_time, '%Y-%m-%d') AS batch_date, record_no,
    user_id, verb, object, product, event_time AS time_stamp
FROM typed
WHERE id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, CAST(event_time AS DATE) ORDER BY record_no
) = 1
