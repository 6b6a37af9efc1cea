-- Each known product's ten most active users of the week.
SELECT product AS product_name,
    CAST(row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, user_id) AS INTEGER)
        AS place,
    user_id,
    count(*) AS event_count
FROM fact_events
WHERE time_stamp >= TIMESTAMP '2023-01-25' AND user_id IS NOT NULL
    AND product IN (SELECT product_name FROM dim_product)
GROUP BY product, user_id
QUALIFY place <= 10
