-- Versions whose school differs from that of the version before, by month.
WITH steps AS (
    SELECT user_id, strftime(effective_date, '%Y-%m') AS year_month,
        lag(school_id) OVER (PARTITION BY user_id ORDER BY effective_date, user_sk) AS from_school,
        school_id AS to_school
    FROM dim_user_type2
    WHERE user_id IS NOT NULL AND effective_date IS NOT NULL AND school_id IS NOT NULL
)
SELECT year_month, from_school, to_school,
    count(*) AS transfer_count, count(DISTINCT user_id) AS user_count
FROM steps
WHERE from_school <> to_school
GROUP BY ALL
