-- Each product's last week against the week before.
WITH users AS (
    SELECT product, user_id,
        count(*) FILTER (time_stamp >= TIMESTAMP '2023-01-25') AS lately,
        count(*) FILTER (time_stamp < TIMESTAMP '2023-01-25') AS earlier
    FROM fact_events
    WHERE time_stamp >= TIMESTAMP '2023-01-18' AND time_stamp < TIMESTAMP '2023-02-01'
    GROUP BY ALL
)
SELECT product,
    CAST(sum(lately) AS BIGINT) AS event_count,
    CAST(sum(earlier) AS BIGINT) AS previous_event_count,
    count(user_id) FILTER (lately > 5 AND earlier > 5) AS kept_users,
    count(user_id) FILTER (lately > 5 AND earlier <= 5) AS gained_users,
    count(user_id) FILTER (lately <= 5 AND earlier > 5) AS lost_users
FROM users
GROUP BY product
