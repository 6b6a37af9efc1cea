-- For each day with events, the users with more than five in the seven days up to it.
WITH days AS (SELECT DISTINCT CAST(time_stamp AS DATE) AS report_date FROM fact_events),
active AS (
    SELECT report_date, product_name, user_id
    FROM fact_events
    JOIN days ON CAST(time_stamp AS DATE) BETWEEN report_date - 6 AND report_date
    LEFT JOIN dim_product ON product_name = product
    WHERE user_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 5
)
SELECT report_date, product_name, count(*) AS users_with_more_than_5_events
FROM active
GROUP BY ALL
