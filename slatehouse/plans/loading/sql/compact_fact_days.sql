-- Each day after a bulk insert. A day is compacted if it had rows before and gained more.
WITH appended AS (
    SELECT time_stamp[:10] AS batch_date
    FROM raw_events
    WHERE TRY_CAST(time_stamp AS TIMESTAMP) IS NOT NULL AND regexp_full_match(
        time_stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'
    )
)
SELECT batch_date, count(*) AS row_count, count(DISTINCT is_new) = 2 AS compacted
FROM (
    SELECT batch_date, false AS is_new FROM fact_events
    UNION ALL
    SELECT batch_date, true FROM appended
)
GROUP BY batch_date
