-- Each day's published rows against the senders' total.
WITH expected AS (
    SELECT batch_id AS batch_date, CAST(sum(expected_results) AS BIGINT) AS expected_results
    FROM batch_manifest
    GROUP BY batch_id
),
stored AS (SELECT batch_date, count(*) AS stored_rows FROM fact_events GROUP BY batch_date)
SELECT batch_date, coalesce(stored_rows, 0) AS row_count, expected_results,
    CASE
        WHEN expected_results IS NULL THEN 'NO_MANIFEST'
        WHEN row_count = expected_results THEN 'MATCH'
        WHEN row_count = 0 THEN 'NOT_LOADED'
        WHEN row_count < expected_results THEN 'SHORT'
        ELSE 'EXCESS'
    END AS status
FROM stored FULL JOIN expected USING (batch_date)
