-- The fact table after merging the staged batches that pass their audit.
WITH audit AS (
    SELECT branch_name, batch_date, count(*) AS staged_rows,
        (SELECT count(*) FROM fact_events f WHERE f.batch_date = s.batch_date)
            + count(DISTINCT id) FILTER (is_new) AS row_count
    FROM (
        SELECT *, NOT EXISTS (
            SELECT 1 FROM fact_events f WHERE f.id = e.id AND f.batch_date = e.batch_date
        ) AS is_new
        FROM staged_events e
    ) s
    GROUP BY branch_name, batch_date
),
expected AS (
    SELECT batch_id AS batch_date, CAST(sum(expected_results) AS BIGINT) AS expected_results
    FROM batch_manifest
    GROUP BY batch_id
),
passing AS (
    SELECT s.*
    FROM staged_events s
    JOIN audit USING (branch_name, batch_date)
    JOIN expected USING (batch_date)
    WHERE row_count = expected_results
),
winners AS (
    SELECT id, user_id, verb, object, product, time_stamp, batch_date, elt_created_at
    FROM passing
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, batch_date ORDER BY stage_no DESC) = 1
),
merged AS (
    SELECT f.* FROM fact_events f ANTI JOIN winners w USING (id, batch_date)
    UNION ALL
    SELECT w.* FROM winners w LEFT JOIN fact_events f USING (id, batch_date)
)
SELECT * FROM merged
