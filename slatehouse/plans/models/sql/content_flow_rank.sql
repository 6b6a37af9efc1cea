-- Twenty iterations of weighted PageRank over learners' steps between kinds of content.
WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, time_stamp, product, object,
        dense_rank() OVER (ORDER BY product, object) AS node
    FROM fact_events
    WHERE user_id IS NOT NULL AND product IS NOT NULL AND object IS NOT NULL
),
nodes AS MATERIALIZED (
    SELECT node, product, object, count(*) OVER () AS size
    FROM visits
    GROUP BY node, product, object
),
steps AS (
    SELECT node AS source, lead(node) OVER in_order AS target
    FROM visits
    WINDOW in_order AS (PARTITION BY user_id ORDER BY time_stamp, node)
    QUALIFY target <> source AND lead(time_stamp) OVER in_order <= time_stamp + INTERVAL 30 MINUTE
),
edges AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM steps
    GROUP BY source, target
),
ranks AS (
    SELECT 0 AS iteration, node, 1 / size AS score FROM nodes
    UNION ALL
    SELECT r.iteration + 1, node,
        0.15 / size + 0.85 * coalesce(received, 0) + 0.85 / size * (
            SELECT coalesce(sum(score), 0) FROM ranks ANTI JOIN edges ON source = node
        )
    FROM ranks r
    JOIN nodes USING (node)
    LEFT JOIN (
        SELECT target AS node, sum(score * share) AS received
        FROM ranks JOIN edges ON source = ranks.node
        GROUP BY target
    ) USING (node)
    WHERE r.iteration < 20
)
SELECT product, object, score FROM ranks JOIN nodes USING (node) WHERE iteration = 20
