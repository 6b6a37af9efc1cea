-- Active users by product, week of first use and weeks since.
WITH visits AS (
    SELECT product, user_id, CAST(date_trunc('week', time_stamp) AS DATE) AS visit_week,
        min(visit_week) OVER (PARTITION BY product, user_id) AS cohort_week
    FROM fact_events
    WHERE user_id IS NOT NULL AND product IS NOT NULL
),
cohorts AS (
    SELECT product, cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL
)
SELECT product, cohort_week, CAST((visit_week - cohort_week) // 7 AS INTEGER) AS week_offset,
    count(DISTINCT user_id) AS active_users,
    cohort_users,
    active_users / cohort_users AS retention
FROM visits JOIN cohorts USING (product, cohort_week)
GROUP BY product, cohort_week, week_offset, cohort_users
