-- Each batch's published and new events against the senders' total.
WITH expected AS (
    SELECT batch_id AS batch_date, CAST(sum(expected_results) AS BIGINT) AS expected_results
    FROM batch_manifest
    GROUP BY batch_id
),
batches AS (
    SELECT batch_id, count(*) AS received_rows,
        count(DISTINCT id) FILTER (NOT EXISTS (
            SELECT 1 FROM fact_events f WHERE f.id = r.id AND f.batch_date = r.batch_id
        )) AS new_events,
        (SELECT count(*) FROM fact_events f WHERE f.batch_date = r.batch_id) AS published_rows
    FROM raw_events r
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id
)
SELECT batches.*, expected_results,
    CASE sign(published_rows + new_events - expected_results)
        WHEN -1 THEN 'WAITING' WHEN 0 THEN 'COMPLETE' WHEN 1 THEN 'OVER' ELSE 'NO_MANIFEST'
    END AS status
FROM batches LEFT JOIN expected ON batch_date = batch_id
