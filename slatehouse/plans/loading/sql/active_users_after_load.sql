-- Each product's active users once the raw batches that pass their audit are published.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            time_stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'
        ) THEN TRY_CAST(time_stamp AS TIMESTAMP) END AS event_time
    FROM raw_events
),
winners AS (
    SELECT id, user_id, verb, object, product, event_time AS time_stamp,
        batch_date, elt_created_at
    FROM typed
    WHERE id IS NOT NULL AND event_time IS NOT NULL AND batch_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, batch_date ORDER BY record_no DESC) = 1
),
merged AS (
    SELECT f.* FROM fact_events f ANTI JOIN winners w USING (id, batch_date)
    UNION ALL
    SELECT w.* FROM winners w LEFT JOIN fact_events f USING (id, batch_date)
),
expected AS (
    SELECT batch_id AS batch_date, CAST(sum(expected_results) AS BIGINT) AS expected_results
    FROM batch_manifest
    GROUP BY batch_id
),
passed AS (
    SELECT batch_date
    FROM merged JOIN expected USING (batch_date)
    GROUP BY batch_date, expected_results
    HAVING count(*) = expected_results
),
published AS (
    SELECT * FROM merged SEMI JOIN passed USING (batch_date)
    UNION ALL
    SELECT * FROM fact_events ANTI JOIN passed USING (batch_date)
)
SELECT product_name, count(DISTINCT user_id) AS users_with_more_than_5_events
FROM (
    SELECT user_id, product_name, count(*) OVER (PARTITION BY user_id, product_name) AS pairs
    FROM published LEFT JOIN dim_product ON product_name = product
    WHERE time_stamp >= TIMESTAMP '2023-02-06'
)
WHERE pairs > 5
GROUP BY ALL
