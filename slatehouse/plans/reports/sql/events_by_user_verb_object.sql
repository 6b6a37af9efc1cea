-- The month's events per user, name, verb and object, once per combination of matches.
WITH named AS (
    SELECT e.user_id, last_name, verb AS event_verb, object, count(*) AS events
    FROM fact_events e
    LEFT JOIN dim_user_type2 d
        ON d.user_id = e.user_id AND effective_date <= time_stamp AND time_stamp <= expiration_date
    WHERE time_stamp >= TIMESTAMP '2023-01-01'
    GROUP BY ALL
)
SELECT user_id, last_name, verb, object_type, CAST(sum(events) AS BIGINT) AS event_count
FROM named
LEFT JOIN dim_verb ON verb = event_verb
LEFT JOIN dim_object ON object_type = object
GROUP BY ALL
