-- The size that each staged batch would give its day, against the senders' total.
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
)
SELECT audit.*, expected_results, coalesce(row_count = expected_results, false) AS passed
FROM audit LEFT JOIN expected USING (batch_date)
