-- The fact table and every raw row whose time can be typed.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            time_stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'
        ) THEN TRY_CAST(time_stamp AS TIMESTAMP) END AS event_time
    FROM raw_events
)
SELECT * FROM fact_events
UNION ALL
SELECT id, user_id, verb, object, product, event_time, strftime(event_time, '%Y-%m-%d'),
    elt_created_at
FROM typed
WHERE event_time IS NOT NULL
