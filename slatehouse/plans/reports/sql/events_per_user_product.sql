-- The week's events per user and product, each weighted by its matches.
WITH matched AS (
    SELECT user_id, product,
        (SELECT count(*) FROM dim_product d WHERE d.product_name = e.product) AS products,
        (SELECT count(*) FROM dim_user_type2 d
         WHERE d.user_id = e.user_id
            AND d.effective_date <= e.time_stamp AND e.time_stamp <= d.expiration_date) AS versions
    FROM fact_events e
    WHERE time_stamp >= TIMESTAMP '2023-01-25'
)
SELECT user_id, CASE WHEN products > 0 THEN product END AS product_name,
    CAST(sum(greatest(products, 1) * greatest(versions, 1)) AS BIGINT) AS event_count
FROM matched
GROUP BY ALL
