-- Events and users by three levels of category, with subtotals.
WITH described AS (
    SELECT *,
        (SELECT d.subject_area FROM dim_product d WHERE d.product_name = f.product
         ORDER BY d.product_sk LIMIT 1) AS subject_area,
        (SELECT d.verb_category FROM dim_verb d WHERE d.verb = f.verb
         ORDER BY d.verb_sk LIMIT 1) AS verb_category,
        (SELECT d.object_category FROM dim_object d WHERE d.object_type = f.object
         ORDER BY d.object_sk LIMIT 1) AS object_category
    FROM fact_events f
)
SELECT
    CAST(3 - bit_count(grouping(subject_area, verb_category, object_category)) AS INTEGER) AS depth,
    subject_area, verb_category, object_category,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count
FROM described
GROUP BY ROLLUP (subject_area, verb_category, object_category)
HAVING count(*) > 0
