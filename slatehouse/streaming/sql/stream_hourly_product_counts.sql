-- Events per hour and known product.
SELECT date_trunc('hour', time_stamp) AS hour_start, product_name,
    count(*) AS event_count,
    count(*) FILTER (verb = 'selected') AS selected_events
FROM fact_events LEFT JOIN (SELECT DISTINCT product_name FROM dim_product) ON product_name = product
GROUP BY ALL
