-- Each typed raw row with its subject area and its user's version at the time.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            time_stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'
        ) THEN TRY_CAST(time_stamp AS TIMESTAMP) END AS event_time
    FROM raw_events
),
described AS (
    SELECT *,
        (SELECT d.subject_area FROM dim_product d WHERE d.product_name = f.product
         ORDER BY d.product_sk LIMIT 1) AS subject_area,
        (SELECT u.user_sk FROM dim_user_type2 u
         WHERE u.user_id = f.user_id
            AND u.effective_date <= f.event_time AND f.event_time <= u.expiration_date
         ORDER BY u.effective_date DESC, u.user_sk DESC LIMIT 1) AS user_sk
    FROM typed f
)
SELECT record_no, id, described.user_id, product, event_time AS time_stamp,
    user_sk, grade_level, school_id, subject_area
FROM described LEFT JOIN dim_user_type2 USING (user_sk)
WHERE event_time IS NOT NULL
