-- The fact table as the newest branch sees it.
WITH winners AS (
    SELECT id, user_id, verb, object, product, time_stamp, batch_date, elt_created_at
    FROM staged_events
    WHERE id IS NOT NULL AND branch_name = (SELECT max(branch_name) FROM staged_events)
    QUALIFY row_number() OVER (PARTITION BY id, batch_date ORDER BY stage_no DESC) = 1
),
merged AS (
    SELECT f.* FROM fact_events f ANTI JOIN winners w USING (id, batch_date)
    UNION ALL
    SELECT w.* FROM winners w LEFT JOIN fact_events f USING (id, batch_date)
)
SELECT * FROM merged
