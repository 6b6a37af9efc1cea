-- One open version for each user's last line of the roster.
WITH listed AS (
    SELECT * FROM user_roster
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY roster_no DESC) = 1
)
SELECT row_number() OVER (ORDER BY user_id) AS user_sk,
    user_id, first_name, last_name, email, user_type, grade_level, school_id,
    TIMESTAMP '2023-03-01' AS effective_date,
    TIMESTAMP '9999-12-31 23:59:59' AS expiration_date,
    true AS is_current,
    TIMESTAMP '2023-03-01' AS created_at,
    TIMESTAMP '2023-03-01' AS updated_at
FROM listed
