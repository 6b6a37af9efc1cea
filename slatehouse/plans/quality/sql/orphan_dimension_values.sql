-- The values in events that their dimension lacks.
WITH orphans (dimension, orphan_value, time_stamp) AS (
    SELECT 'user', user_id, time_stamp
    FROM fact_events f ANTI JOIN dim_user_type2 d ON d.user_id = f.user_id
    UNION ALL
    SELECT 'verb', verb, time_stamp
    FROM fact_events f ANTI JOIN dim_verb d ON d.verb = f.verb
    UNION ALL
    SELECT 'object', object, time_stamp
    FROM fact_events f ANTI JOIN dim_object d ON d.object_type = f.object
    UNION ALL
    SELECT 'product', product, time_stamp
    FROM fact_events f ANTI JOIN dim_product d ON d.product_name = f.product
)
SELECT dimension, orphan_value,
    count(*) AS event_count, min(time_stamp) AS first_seen, max(time_stamp) AS last_seen
FROM orphans
WHERE orphan_value IS NOT NULL
GROUP BY ALL
