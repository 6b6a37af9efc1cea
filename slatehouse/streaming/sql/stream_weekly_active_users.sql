-- Users with more than five events in a week and product, and the time of the sixth.
SELECT CAST(date_trunc('week', time_stamp) AS DATE) AS week_start, product, user_id,
    count(*) AS event_count,
    list(time_stamp ORDER BY time_stamp)[6] AS qualified_at
FROM fact_events
WHERE user_id IS NOT NULL AND product IS NOT NULL
GROUP BY ALL
HAVING count(*) > 5
