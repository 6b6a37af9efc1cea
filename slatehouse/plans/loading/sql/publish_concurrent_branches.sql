-- Each batch's outcome, which must be as if the branches had been published one by one.
WITH RECURSIVE expected AS (
    SELECT batch_id AS batch_date, CAST(sum(expected_results) AS BIGINT) AS expected_results
    FROM batch_manifest
    GROUP BY batch_id
),
batches AS (
    SELECT branch_name, batch_date, expected_results, has_ids,
        row_number() OVER (PARTITION BY batch_date ORDER BY branch_name) AS turn,
        (SELECT count(*) FROM fact_events f WHERE f.batch_date = b.batch_date) AS stored_rows,
        (SELECT coalesce(list(DISTINCT s.id), [])
         FROM staged_events s ANTI JOIN fact_events USING (id, batch_date)
         WHERE s.branch_name = b.branch_name AND s.batch_date = b.batch_date) AS new_ids
    FROM (
        SELECT branch_name, batch_date, count(id) > 0 AS has_ids FROM staged_events GROUP BY ALL
    ) b
    LEFT JOIN expected USING (batch_date)
),
steps AS (
    SELECT DISTINCT batch_date, CAST(0 AS BIGINT) AS turn, stored_rows AS row_count,
        CAST([] AS VARCHAR[]) AS added_ids
    FROM batches
    UNION ALL
    SELECT batch_date, turn, stored_rows + len(ids),
        CASE WHEN stored_rows + len(ids) = expected_results THEN ids ELSE added_ids END
    FROM (
        SELECT b.*, s.added_ids, list_distinct(s.added_ids || b.new_ids) AS ids
        FROM steps s JOIN batches b ON b.batch_date = s.batch_date AND b.turn = s.turn + 1
    )
)
SELECT branch_name, batch_date, row_count, expected_results,
    CASE
        WHEN NOT has_ids THEN 'EMPTY'
        WHEN row_count = expected_results THEN 'PUBLISHED'
        ELSE 'HELD'
    END AS status,
    stored_rows + max(len(added_ids)) OVER (PARTITION BY batch_date) AS final_rows
FROM batches JOIN steps USING (batch_date, turn)
