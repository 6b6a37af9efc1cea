-- The keys that each two branches share, and those on which they disagree.
WITH winners AS (
    SELECT * FROM staged_events
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_name, id, batch_date ORDER BY stage_no DESC) = 1
)
SELECT a.branch_name AS branch_a, b.branch_name AS branch_b,
    count(*) AS shared_keys,
    count(*) FILTER (
        a.user_id IS DISTINCT FROM b.user_id
        OR a.verb IS DISTINCT FROM b.verb
        OR a.object IS DISTINCT FROM b.object
        OR a.product IS DISTINCT FROM b.product
        OR a.time_stamp IS DISTINCT FROM b.time_stamp
    ) AS conflicting_keys
FROM winners a JOIN winners b USING (id, batch_date)
WHERE a.branch_name < b.branch_name
GROUP BY ALL
