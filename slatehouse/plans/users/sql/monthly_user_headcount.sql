-- Users by the version that describes them at the start of each month.
WITH snapshots (snapshot_date) AS (
    VALUES (DATE '2022-11-01'), (DATE '2022-12-01'), (DATE '2023-01-01'), (DATE '2023-02-01')
),
described AS (
    SELECT *
    FROM dim_user_type2
    JOIN snapshots ON effective_date <= snapshot_date AND snapshot_date <= expiration_date
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, user_id ORDER BY effective_date DESC, user_sk DESC
    ) = 1
)
SELECT snapshot_date, school_id, user_type, grade_level, count(*) AS user_count
FROM described
GROUP BY ALL
