-- Each event with one key per dimension, -1 without a match.
WITH described AS (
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
    FROM fact_events f
)
SELECT id, user_id, verb, object, product, time_stamp, batch_date, elt_created_at,
    coalesce(product_sk, -1) AS product_sk,
    coalesce(verb_sk, -1) AS verb_sk,
    coalesce(object_sk, -1) AS object_sk,
    coalesce(user_sk, -1) AS user_sk
FROM described
