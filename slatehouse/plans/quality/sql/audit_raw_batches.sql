-- The quality counts of each raw batch.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            time_stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'
        ) THEN TRY_CAST(time_stamp AS TIMESTAMP) END AS event_time
    FROM raw_events
)
SELECT batch_id,
    count(*) AS raw_rows,
    count(*) - count(id) AS null_ids,
    count(id) - count(DISTINCT id) AS duplicate_rows,
    count(*) - count(event_time) AS bad_times,
    count(*) FILTER (batch_id IS DISTINCT FROM split_part(split_part(source_file, '/', -1), '_', 1))
        AS other_day_rows,
    count(user_id) FILTER (
        NOT EXISTS (SELECT 1 FROM dim_user_type2 d WHERE d.user_id = typed.user_id)
    ) AS orphan_users,
    count(verb) FILTER (
        NOT EXISTS (SELECT 1 FROM dim_verb d WHERE d.verb = typed.verb)
    ) AS orphan_verbs,
    count(object) FILTER (
        NOT EXISTS (SELECT 1 FROM dim_object d WHERE d.object_type = typed.object)
    ) AS orphan_objects,
    count(product) FILTER (
        NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_name = typed.product)
    ) AS orphan_products,
    null_ids = 0 AND duplicate_rows = 0 AND bad_times = 0 AS passed
FROM typed
GROUP BY batch_id
