-- Each attribute in which a version differs from the one before it.
WITH versions AS (
    SELECT *, [first_name, last_name, email, user_type, grade_level, school_id] AS attributes,
        lag(attributes) OVER (PARTITION BY user_id ORDER BY effective_date, user_sk) AS earlier
    FROM dim_user_type2
    WHERE user_id IS NOT NULL AND effective_date IS NOT NULL
),
compared AS (
    SELECT user_sk,
        unnest(['first_name', 'last_name', 'email', 'user_type', 'grade_level', 'school_id'])
            AS attribute,
        user_id, effective_date AS changed_at,
        unnest(earlier) AS old_value, unnest(attributes) AS new_value
    FROM versions
    WHERE earlier IS NOT NULL
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
