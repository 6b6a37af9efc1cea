-- The events that each branch would add or change.
WITH winners AS (
    SELECT * FROM staged_events
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_name, id, batch_date ORDER BY stage_no DESC) = 1
)
SELECT w.branch_name, w.id, w.batch_date,
    CASE WHEN count(f.id) = 0 THEN 'ADDED' ELSE 'CHANGED' END AS change,
    list_filter([
        CASE WHEN count(f.id) FILTER (f.user_id IS DISTINCT FROM w.user_id) > 0
            THEN 'user_id' END,
        CASE WHEN count(f.id) FILTER (f.verb IS DISTINCT FROM w.verb) > 0
            THEN 'verb' END,
        CASE WHEN count(f.id) FILTER (f.object IS DISTINCT FROM w.object) > 0
            THEN 'object' END,
        CASE WHEN count(f.id) FILTER (f.product IS DISTINCT FROM w.product) > 0
            THEN 'product' END,
        CASE WHEN count(f.id) FILTER (f.time_stamp IS DISTINCT FROM w.time_stamp) > 0
            THEN 'time_stamp' END
    ], lambda name: name IS NOT NULL) AS changed_columns
FROM winners w LEFT JOIN fact_events f ON f.id = w.id AND f.batch_date = w.batch_date
GROUP BY w.branch_name, w.id, w.batch_date
HAVING change = 'ADDED' OR len(changed_columns) > 0
