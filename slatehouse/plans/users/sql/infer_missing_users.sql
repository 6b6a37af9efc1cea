-- The dimension and a placeholder for each user that only the events know.
SELECT * FROM dim_user_type2
UNION ALL BY NAME
SELECT (SELECT coalesce(max(user_sk), 0) FROM dim_user_type2)
        + row_number() OVER (ORDER BY user_id) AS user_sk,
    user_id,
    min(time_stamp) AS effective_date,
    TIMESTAMP '9999-12-31 23:59:59' AS expiration_date,
    true AS is_current,
    TIMESTAMP '2023-03-01' AS created_at,
    TIMESTAMP '2023-03-01' AS updated_at
FROM fact_events ANTI JOIN dim_user_type2 USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
