-- Monthly use by subject area and by the user's school and grade at the time.
WITH described AS (
    SELECT *,
        (SELECT d.subject_area FROM dim_product d WHERE d.product_name = f.product
         ORDER BY d.product_sk LIMIT 1) AS subject_area,
        (SELECT d.is_interactive FROM dim_object d WHERE d.object_type = f.object
         ORDER BY d.object_sk LIMIT 1) AS is_interactive,
        (SELECT u.user_sk FROM dim_user_type2 u
         WHERE u.user_id = f.user_id
            AND u.effective_date <= f.time_stamp AND f.time_stamp <= u.expiration_date
         ORDER BY u.effective_date DESC, u.user_sk DESC LIMIT 1) AS user_sk
    FROM fact_events f
)
SELECT strftime(time_stamp, '%Y-%m') AS year_month, school_id, grade_level, subject_area,
    count(*) AS event_count,
    count(DISTINCT described.user_id) AS user_count,
    count(*) FILTER (is_interactive) AS interactive_events
FROM described LEFT JOIN dim_user_type2 USING (user_sk)
GROUP BY ALL
