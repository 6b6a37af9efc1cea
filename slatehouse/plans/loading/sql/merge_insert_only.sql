-- The fact table after inserting new keys only.
WITH winners AS (
    SELECT id, user_id, verb, object, product, time_stamp, batch_date, elt_created_at
    FROM staged_events
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, batch_date ORDER BY stage_no DESC) = 1
)
SELECT *, 'KEPT' AS action FROM fact_events
UNION ALL
SELECT w.*, 'INSERTED' FROM winners w ANTI JOIN fact_events USING (id, batch_date)
