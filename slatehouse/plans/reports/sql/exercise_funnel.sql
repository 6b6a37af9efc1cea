-- Per day and product, the users who opened, then attempted, then finished.
WITH opened AS (
    SELECT *, CAST(time_stamp AS DATE) AS event_date,
        min(time_stamp) FILTER (verb = 'opened')
            OVER (PARTITION BY user_id, product, event_date) AS opened_at
    FROM fact_events
    WHERE user_id IS NOT NULL AND product IS NOT NULL
),
attempted AS (
    SELECT *,
        min(time_stamp) FILTER (verb = 'attempted' AND time_stamp > opened_at)
            OVER (PARTITION BY user_id, product, event_date) AS attempted_at
    FROM opened
    WHERE opened_at IS NOT NULL
)
SELECT event_date, product,
    count(DISTINCT user_id) AS opened_users,
    count(DISTINCT user_id) FILTER (attempted_at IS NOT NULL) AS attempted_users,
    count(DISTINCT user_id) FILTER (verb = 'finished' AND time_stamp > attempted_at)
        AS finished_users
FROM attempted
GROUP BY ALL
