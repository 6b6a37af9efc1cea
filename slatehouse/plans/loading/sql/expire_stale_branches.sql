-- Each branch and whether it was last written more than a week ago.
SELECT branch_name,
    max(elt_created_at) AS last_written,
    count(*) AS staged_rows,
    CASE WHEN last_written < TIMESTAMP '2023-02-03' THEN 'DROPPED' ELSE 'KEPT' END AS action,
    CASE WHEN action = 'KEPT' THEN staged_rows ELSE 0 END AS rows_left
FROM staged_events
GROUP BY branch_name
