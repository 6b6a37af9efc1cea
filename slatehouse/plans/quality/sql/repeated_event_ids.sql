-- The ids that two or more fact rows hold.
SELECT id,
    count(*) AS row_count,
    count(DISTINCT batch_date) AS day_count,
    count(DISTINCT (user_id, verb, object, product, time_stamp)) AS variant_count,
    min(time_stamp) AS first_seen,
    max(time_stamp) AS last_seen
FROM fact_events
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
