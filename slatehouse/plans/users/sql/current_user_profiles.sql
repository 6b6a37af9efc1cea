-- Each user's current version with the highest key.
SELECT user_id, user_sk, first_name, last_name, email, user_type, grade_level, school_id,
    effective_date,
    count(*) FILTER (is_current) OVER history AS current_rows,
    count(*) OVER history AS version_count
FROM dim_user_type2
WHERE user_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id)
QUALIFY user_sk = max(user_sk) FILTER (is_current) OVER history
