-- The net change in each distinct fact row's count when all branches are published.
WITH winners AS (
    SELECT id, user_id, verb, object, product, time_stamp, batch_date, elt_created_at
    FROM staged_events
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, batch_date ORDER BY branch_name DESC, stage_no DESC
    ) = 1
),
merged AS (
    SELECT f.* FROM fact_events f ANTI JOIN winners w USING (id, batch_date)
    UNION ALL
    SELECT w.* FROM winners w LEFT JOIN fact_events f USING (id, batch_date)
)
SELECT * EXCLUDE (sign), CAST(sum(sign) AS BIGINT) AS row_change
FROM (SELECT *, 1 AS sign FROM merged UNION ALL BY NAME SELECT *, -1 AS sign FROM fact_events)
GROUP BY ALL
HAVING row_change <> 0
