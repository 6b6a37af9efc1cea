-- The dimension with each user's versions chained end to start.
WITH placed AS (
    SELECT *,
        lead(effective_date) OVER (PARTITION BY user_id ORDER BY effective_date, user_sk) AS next_at
    FROM dim_user_type2
    WHERE user_id IS NOT NULL AND effective_date IS NOT NULL
),
mended AS (
    SELECT user_sk, coalesce(next_at, TIMESTAMP '9999-12-31 23:59:59') AS ends_at,
        next_at IS NULL AS is_open, TIMESTAMP '2023-03-01' AS mended_at
    FROM placed
    WHERE (next_at IS NOT NULL OR is_current IS DISTINCT FROM false)
        AND (ends_at IS DISTINCT FROM expiration_date OR is_open IS DISTINCT FROM is_current)
)
SELECT d.* REPLACE (
    coalesce(ends_at, expiration_date) AS expiration_date,
    coalesce(is_open, is_current) AS is_current,
    coalesce(mended_at, updated_at) AS updated_at
)
FROM dim_user_type2 d LEFT JOIN mended USING (user_sk)
