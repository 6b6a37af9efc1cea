-- For each user, all users that chains of shared addresses reach.
WITH RECURSIVE addresses AS (
    SELECT DISTINCT user_id, lower(trim(email, ' ')) AS address
    FROM dim_user_type2
    WHERE user_id IS NOT NULL
),
reach AS (
    SELECT user_id, user_id AS other FROM addresses
    UNION
    SELECT r.user_id, b.user_id
    FROM reach r
    JOIN addresses a ON a.user_id = r.other
    JOIN addresses b ON b.address = a.address AND b.address <> ''
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
