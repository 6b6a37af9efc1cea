-- The fact table after an audited load of the raw zone, each event with one key per dimension.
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
    WHERE id IS NOT NULL AND event_time IS NOT NULL AND batch_date = batch_id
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
),
described AS (
    SELECT *,
        (SELECT d.product_sk FROM dim_product d WHERE d.product_name = f.product
         ORDER BY d.product_sk LIMIT 1) AS product_sk,
        (SELECT d.verb_sk FROM dim_verb d WHERE d.verb = f.verb
         ORDER BY d.verb_sk LIMIT 1) AS verb_sk,
        (SELECT d.object_sk FROM dim_object d WHERE d.object_type = f.object
         ORDER BY d.object_sk LIMIT 1) AS object_sk,
        (SELECT u.user_sk FROM dim_user_type2 u
         WHERE u.user_id = f.user_id
            AND u.effective_date <= f.time_stamp AND f.time_stamp <= u.expiration_date
         ORDER BY u.effective_date DESC, u.user_sk DESC LIMIT 1) AS user_sk
    FROM published f
)
SELECT id, user_id, verb, object, product, time_stamp, batch_date, elt_created_at,
    coalesce(product_sk, -1) AS product_sk,
    coalesce(verb_sk, -1) AS verb_sk,
    coalesce(object_sk, -1) AS object_sk,
    coalesce(user_sk, -1) AS user_sk
FROM described
