-- Each user's runs of events that are at most 30 minutes apart.
WITH marked AS (
    SELECT *,
        CASE WHEN coalesce(time_stamp > lag(time_stamp) OVER in_order + INTERVAL 30 MINUTE, true)
            THEN time_stamp END AS starts_at
    FROM fact_events
    WHERE user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY time_stamp)
),
assigned AS (
    SELECT *,
        max(starts_at) OVER (PARTITION BY user_id ORDER BY time_stamp) AS session_start
    FROM marked
)
SELECT user_id, session_start, max(time_stamp) AS session_end, count(*) AS event_count,
    count(DISTINCT product) AS product_count
FROM assigned
GROUP BY ALL
