-- Each user's stored versions and changes as one history without repeats.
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
)
SELECT
    coalesce(
        user_sk,
        (SELECT coalesce(max(user_sk), 0) FROM dim_user_type2)
            + row_number() OVER (PARTITION BY is_change ORDER BY changed_at, number)
    ) AS user_sk,
    user_id, first_name, last_name, email, user_type, grade_level, school_id,
    changed_at AS effective_date,
    coalesce(lead(changed_at) OVER history, ends_at) AS expiration_date,
    lead(changed_at) OVER history IS NULL AND is_open AS is_current
FROM remaining JOIN endings USING (user_id)
WINDOW history AS (PARTITION BY user_id ORDER BY changed_at)
