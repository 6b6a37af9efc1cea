-- Each sender's events against its declared count, and the published rows that no sender explains.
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
    SELECT file_path, record ->> '$.id' AS id, record ->> '$.common.timestamp' AS sent_time
    FROM (SELECT file_path, unnest(elements) AS record FROM readable)
),
events AS (
    SELECT DISTINCT file_path, sent_time[:10] AS batch_id, id
    FROM records
    WHERE id IS NOT NULL AND TRY_CAST(sent_time AS TIMESTAMP) IS NOT NULL AND regexp_full_match(
        sent_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}'
    )
),
sent AS (
    SELECT batch_id, split_part(file_path, '/', -2) AS sender, id,
        bool_or(batch_id = split_part(split_part(file_path, '/', -1), '_', 1)) AS loadable
    FROM events
    GROUP BY ALL
),
senders AS (
    SELECT batch_id, sender, count(*) FILTER (loadable) AS loadable_events,
        count(*) FILTER (NOT loadable) AS late_events,
        CAST(sum(expected_results) AS BIGINT) AS expected_results
    FROM (FROM sent UNION ALL BY NAME FROM batch_manifest)
    GROUP BY ALL
),
days AS (
    SELECT batch_id, sum(loadable_events) AS loadable_events, sum(expected_results) AS declared,
        (SELECT count(*) FROM fact_events f WHERE f.batch_date = d.batch_id) + (
            SELECT count(DISTINCT s.id)
            FROM sent s ANTI JOIN fact_events f ON f.id = s.id AND f.batch_date = s.batch_id
            WHERE s.loadable AND s.batch_id = d.batch_id
        ) AS row_count
    FROM senders d
    GROUP BY batch_id
),
lines AS (
    SELECT *, 0 AS stored_surplus FROM senders
    UNION ALL
    SELECT batch_id, NULL, 0, 0, NULL, row_count - loadable_events
    FROM days
    WHERE row_count <> loadable_events
)
SELECT batch_id, sender, l.loadable_events, late_events,
    CAST(stored_surplus AS BIGINT) AS stored_surplus, expected_results,
    CAST(row_count - declared AS BIGINT) AS day_difference,
    CASE
        WHEN stored_surplus > 0 THEN 'STORED_SURPLUS'
        WHEN stored_surplus < 0 THEN 'SHARED_EVENTS'
        WHEN expected_results IS NULL THEN 'UNDECLARED'
        WHEN l.loadable_events = expected_results THEN 'MATCH'
        WHEN l.loadable_events > expected_results THEN 'EXCESS'
        WHEN day_difference = 0 THEN 'ALREADY_STORED'
        WHEN l.loadable_events + late_events = 0 THEN 'MISSING'
        WHEN l.loadable_events + late_events >= expected_results THEN 'LATE'
        ELSE 'SHORT'
    END AS status
FROM lines l JOIN days USING (batch_id)
