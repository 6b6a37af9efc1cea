-- The dimension with changed users versioned, new ones added and leavers expired.
WITH current_rows AS (
    SELECT *, [first_name, last_name, email, user_type, grade_level, school_id] AS attributes
    FROM dim_user_type2
    WHERE is_current AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY user_sk DESC) = 1
),
listed AS (
    SELECT *, [first_name, last_name, email, user_type, grade_level, school_id] AS attributes
    FROM user_roster
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY roster_no DESC) = 1
),
unchanged AS (
    SELECT user_id
    FROM listed l JOIN current_rows c USING (user_id)
    WHERE l.attributes IS NOT DISTINCT FROM c.attributes
),
endings AS (
    SELECT user_id, TIMESTAMP '2023-03-01' AS ends_at
    FROM current_rows ANTI JOIN unchanged USING (user_id)
)
SELECT d.* REPLACE (
    coalesce(ends_at, expiration_date) AS expiration_date,
    is_current AND ends_at IS NULL AS is_current,
    coalesce(ends_at, updated_at) AS updated_at
)
FROM dim_user_type2 d LEFT JOIN endings e ON e.user_id = d.user_id AND d.is_current
UNION ALL
SELECT (SELECT coalesce(max(user_sk), 0) FROM dim_user_type2)
        + row_number() OVER (ORDER BY user_id),
    user_id, first_name, last_name, email, user_type, grade_level, school_id,
    TIMESTAMP '2023-03-01', TIMESTAMP '9999-12-31 23:59:59', true,
    TIMESTAMP '2023-03-01', TIMESTAMP '2023-03-01'
FROM listed ANTI JOIN unchanged USING (user_id)
