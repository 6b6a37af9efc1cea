-- Users with more than five events in the week, per product.
SELECT product_name, count(DISTINCT user_id) AS users_with_more_than_5_events
FROM (
    SELECT user_id, product_name, count(*) OVER (PARTITION BY user_id, product_name) AS pairs
    FROM fact_events LEFT JOIN dim_product ON product_name = product
    WHERE time_stamp >= TIMESTAMP '2023-01-25'
)
WHERE pairs > 5
GROUP BY ALL
