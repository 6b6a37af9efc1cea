-- Each load day's events by their age in days.
SELECT CAST(elt_created_at AS DATE) AS load_date,
    CAST(CAST(elt_created_at AS DATE) - CAST(time_stamp AS DATE) AS INTEGER) AS lag_days,
    count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY load_date) AS share
FROM fact_events
GROUP BY load_date, lag_days
