-- How often each verb follows each other within 30 minutes, per product.
WITH actions AS (
    SELECT DISTINCT user_id, product, time_stamp, verb
    FROM fact_events
    WHERE user_id IS NOT NULL AND product IS NOT NULL AND verb IS NOT NULL
),
steps AS (
    SELECT product, verb, lead(verb) OVER in_order AS next_verb
    FROM actions
    WINDOW in_order AS (PARTITION BY user_id, product ORDER BY time_stamp, verb)
    QUALIFY lead(time_stamp) OVER in_order <= time_stamp + INTERVAL 30 MINUTE
)
SELECT product, verb, next_verb,
    count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY product, verb) AS probability,
    row_number() OVER (PARTITION BY product, verb ORDER BY count(*) DESC, next_verb) = 1
        AS is_prediction
FROM steps
GROUP BY product, verb, next_verb
