-- Current students whose last event, if any, lies before the week.
WITH current_rows AS (
    SELECT * FROM dim_user_type2
    WHERE is_current AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY user_sk DESC) = 1
)
SELECT user_id, school_id, grade_level,
    count(time_stamp) AS event_count, max(time_stamp) AS last_event_at
FROM current_rows LEFT JOIN fact_events USING (user_id)
WHERE user_type = 'student'
GROUP BY ALL
HAVING count(*) FILTER (time_stamp >= TIMESTAMP '2023-01-25') = 0
