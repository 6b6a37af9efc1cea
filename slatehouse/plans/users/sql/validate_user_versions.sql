-- Each version with each of its problems.
WITH complete AS (
    SELECT *,
        lead(effective_date) OVER (PARTITION BY user_id ORDER BY effective_date, user_sk)
            AS next_at,
        count(*) FILTER (is_current) OVER (PARTITION BY user_id) AS current_rows
    FROM dim_user_type2
    WHERE user_id IS NOT NULL AND effective_date IS NOT NULL AND expiration_date IS NOT NULL
        AND is_current IS NOT NULL
)
SELECT user_sk, 'NULL_FIELD' AS problem, user_id
FROM dim_user_type2 ANTI JOIN complete USING (user_sk)
UNION ALL
SELECT user_sk, 'INVERTED', user_id FROM complete WHERE expiration_date < effective_date
UNION ALL
SELECT user_sk, 'FLAG_MISMATCH', user_id FROM complete
WHERE is_current <> (expiration_date = TIMESTAMP '9999-12-31 23:59:59')
UNION ALL
SELECT user_sk, 'MULTIPLE_CURRENT', user_id FROM complete WHERE is_current AND current_rows > 1
UNION ALL
SELECT user_sk, 'OVERLAP', user_id FROM complete WHERE expiration_date > next_at
UNION ALL
SELECT user_sk, 'GAP', user_id FROM complete WHERE expiration_date < next_at
