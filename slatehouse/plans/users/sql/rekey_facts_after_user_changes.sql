-- Each event's user key in the given dimension, and in the history rebuilt with all changes.
WITH all_points AS (
    SELECT *, effective_date AS changed_at, false AS is_change, user_sk AS number
    FROM dim_user_type2
    UNION ALL BY NAME
    SELECT *, true AS is_change, change_id AS number FROM user_changes
),
points AS (
    SELECT *, [first_name, last_name, email, user_type, grade_level, school_id] AS attributes
    FROM all_points
    WHERE user_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, changed_at ORDER BY is_change DESC, number DESC
    ) = 1
),
endings AS (
    SELECT user_id, is_current IS DISTINCT FROM false AS is_open,
        CASE WHEN is_open THEN TIMESTAMP '9999-12-31 23:59:59' ELSE expiration_date END AS ends_at
    FROM points
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC) = 1
),
remaining AS (
    SELECT * FROM points
    QUALIFY attributes
        IS DISTINCT FROM lag(attributes) OVER (PARTITION BY user_id ORDER BY changed_at)
),
keyed AS (
    SELECT user_id, changed_at, is_open, ends_at,
        coalesce(
            user_sk,
            (SELECT coalesce(max(user_sk), 0) FROM dim_user_type2)
                + row_number() OVER (PARTITION BY is_change ORDER BY changed_at, number)
        ) AS new_sk
    FROM remaining JOIN endings USING (user_id)
)
SELECT f.id, f.user_id, f.time_stamp, f.batch_date,
    coalesce((
        SELECT u.user_sk FROM dim_user_type2 u
        WHERE u.user_id = f.user_id
            AND u.effective_date <= f.time_stamp AND f.time_stamp <= u.expiration_date
        ORDER BY u.effective_date DESC, u.user_sk DESC LIMIT 1
    ), -1) AS old_user_sk,
    CASE WHEN k.is_open OR f.time_stamp <= k.ends_at THEN k.new_sk ELSE -1 END AS user_sk
FROM fact_events f ASOF LEFT JOIN keyed k ON k.user_id = f.user_id AND k.changed_at <= f.time_stamp
