-- The users that each two known products share.
WITH audiences AS (
    SELECT product, user_id, count(*) OVER (PARTITION BY product) AS users
    FROM fact_events
    WHERE user_id IS NOT NULL AND product IN (SELECT product_name FROM dim_product)
    GROUP BY product, user_id
)
SELECT a.product AS product_a, b.product AS product_b, a.users AS users_a, b.users AS users_b,
    count(*) AS shared_users,
    count(*) / (a.users + b.users - count(*)) AS overlap
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.product < b.product
GROUP BY a.product, b.product, a.users, b.users
