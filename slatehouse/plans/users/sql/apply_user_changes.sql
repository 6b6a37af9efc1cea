-- The dimension with current versions expired and one version added per real change.
WITH current_rows AS (
    SELECT *, [first_name, last_name, email, user_type, grade_level, school_id] AS attributes
    FROM dim_user_type2
    WHERE is_current AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY user_sk DESC) = 1
),
points AS (
    SELECT *, [first_name, last_name, email, user_type, grade_level, school_id] AS attributes
    FROM user_changes c
    WHERE user_id IS NOT NULL AND changed_at IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM dim_user_type2 d
        WHERE d.user_id = c.user_id AND d.effective_date >= c.changed_at
    )
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
),
real_changes AS (
    SELECT p.*
    FROM points p LEFT JOIN current_rows c USING (user_id)
    QUALIFY p.attributes IS DISTINCT FROM
        coalesce(lag(p.attributes) OVER (PARTITION BY user_id ORDER BY changed_at), c.attributes)
),
endings AS (SELECT user_id, min(changed_at) AS ends_at FROM real_changes GROUP BY user_id)
SELECT d.* REPLACE (
    coalesce(ends_at, expiration_date) AS expiration_date,
    is_current AND ends_at IS NULL AS is_current,
    coalesce(ends_at, updated_at) AS updated_at
)
FROM dim_user_type2 d LEFT JOIN endings e ON e.user_id = d.user_id AND d.is_current
UNION ALL
SELECT (SELECT coalesce(max(user_sk), 0) FROM dim_user_type2)
        + row_number() OVER (ORDER BY changed_at, change_id),
    user_id, first_name, last_name, email, user_type, grade_level, school_id,
    changed_at,
    coalesce(lead(changed_at) OVER history, TIMESTAMP '9999-12-31 23:59:59'),
    lead(changed_at) OVER history IS NULL,
    changed_at,
    coalesce(lead(changed_at) OVER history, changed_at)
FROM real_changes
WINDOW history AS (PARTITION BY user_id ORDER BY changed_at)
