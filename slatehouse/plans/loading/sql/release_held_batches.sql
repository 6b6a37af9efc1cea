-- Each night's outcome for each day. A day's count is that of all its events so far, held or not.
WITH arrays AS (
    SELECT file_path, arrived_at, json_extract(document, '$[*]') AS elements
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content END AS document FROM event_files)
    WHERE json_type(document) = 'ARRAY'
),
readable AS (
    SELECT * FROM arrays
    WHERE len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
),
records AS (
    SELECT file_path, arrived_at, unnest(elements) AS record,
        CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS position
    FROM readable
),
flat AS (
    SELECT *,
        record ->> '$.id' AS id,
        record ->> '$.common.userId' AS user_id,
        record ->> '$.common.verb' AS verb,
        record ->> '$.common.object' AS object,
        record ->> '$.common.product' AS product,
        record ->> '$.common.timestamp' AS time_stamp
    FROM records
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            time_stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'
        ) THEN TRY_CAST(time_stamp AS TIMESTAMP) END AS event_time
    FROM flat
),
arrivals AS (
    SELECT DISTINCT id, CAST(arrived_at AS DATE) AS run_date,
        strftime(event_time, '%Y-%m-%d') AS batch_date
    FROM typed
    WHERE id IS NOT NULL AND event_time IS NOT NULL
),
audits AS (
    SELECT *,
        (SELECT count(*) FROM fact_events f WHERE f.batch_date = r.batch_date)
            + (SELECT count(DISTINCT id)
               FROM arrivals a ANTI JOIN fact_events USING (id, batch_date)
               WHERE a.batch_date = r.batch_date AND a.run_date <= r.run_date) AS row_count,
        (SELECT CAST(sum(expected_results) AS BIGINT) FROM batch_manifest
         WHERE batch_id = r.batch_date) AS expected_results
    FROM (SELECT DISTINCT run_date, batch_date FROM arrivals) r
),
chained AS (
    SELECT *,
        lag(run_date) OVER nights AS last_run,
        max(run_date) FILTER (row_count = expected_results) OVER (
            nights ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS last_publish
    FROM audits
    WINDOW nights AS (PARTITION BY batch_date ORDER BY run_date)
)
SELECT run_date, batch_date,
    (SELECT count(DISTINCT id) FROM arrivals a
     WHERE a.batch_date = c.batch_date AND a.run_date <= c.run_date
        AND (c.last_publish IS NULL OR a.run_date > c.last_publish)) AS waiting_events,
    row_count, expected_results,
    CASE
        WHEN row_count IS DISTINCT FROM expected_results THEN 'HELD'
        WHEN last_run IS DISTINCT FROM last_publish THEN 'RELEASED'
        ELSE 'PUBLISHED'
    END AS status
FROM chained c
