-- Each partition's events of another day, and those stamped later than their own load.
SELECT batch_date, count(*) AS row_count,
    count(*) FILTER (strftime(time_stamp, '%Y-%m-%d') <> batch_date) AS misfiled_rows,
    count(*) FILTER (time_stamp > elt_created_at) AS future_rows
FROM fact_events
GROUP BY batch_date
