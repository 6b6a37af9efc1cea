-- The fact table with each staged day replaced by its newest delivery.
WITH newest AS (
    SELECT * FROM staged_events
    WHERE id IS NOT NULL
    QUALIFY branch_name = first(branch_name) OVER (PARTITION BY batch_date ORDER BY stage_no DESC)
),
winners AS (
    SELECT id, user_id, verb, object, product, time_stamp, batch_date, elt_created_at
    FROM newest
    QUALIFY row_number() OVER (PARTITION BY id, batch_date ORDER BY stage_no DESC) = 1
)
SELECT * FROM fact_events ANTI JOIN winners USING (batch_date)
UNION ALL
SELECT * FROM winners
