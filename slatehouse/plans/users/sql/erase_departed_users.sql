-- Per table and day, the rows of users who are on no roster, and what is left without them.
WITH departed AS (
    SELECT DISTINCT user_id, true AS has_left
    FROM dim_user_type2 ANTI JOIN user_roster USING (user_id)
),
named AS (
    SELECT 'fact_events' AS table_name, batch_date, user_id, true AS is_event FROM fact_events
    UNION ALL SELECT 'raw_events', batch_date, user_id, true FROM raw_events
    UNION ALL SELECT 'staged_events', batch_date, user_id, true FROM staged_events
    UNION ALL SELECT 'dim_user_type2', NULL, user_id, false FROM dim_user_type2
    UNION ALL SELECT 'user_changes', NULL, user_id, false FROM user_changes
)
SELECT table_name, batch_date,
    count(has_left) AS erased_rows,
    count(*) FILTER (is_event OR has_left IS NULL) AS rows_after,
    count(*) FILTER (user_id IS NULL OR is_event AND has_left) AS null_user_rows,
    count(DISTINCT user_id) FILTER (has_left IS NULL) AS user_count
FROM named LEFT JOIN departed USING (user_id)
GROUP BY ALL
