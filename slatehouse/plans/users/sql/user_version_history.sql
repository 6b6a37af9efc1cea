-- Each user's versions, numbered by effective date.
SELECT user_id,
    CAST(row_number() OVER history AS INTEGER) AS version_no,
    * EXCLUDE (user_sk, user_id, user_type, created_at, updated_at)
FROM dim_user_type2
WHERE user_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY effective_date NULLS LAST, user_sk)
