-- The events of each calendar day, and how many of them a time-bounded read returns.
SELECT strftime(time_stamp, '%Y-%m-%d') AS event_day,
    count(*) AS row_count,
    min(time_stamp) AS first_event,
    max(time_stamp) AS last_event,
    count(*) FILTER (time_stamp >= TIMESTAMP '2023-01-25 12:00:00') AS recent_rows
FROM fact_events
GROUP BY ALL
