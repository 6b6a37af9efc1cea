-- Per day and dimension, the events with no match and with several.
WITH matched (batch_date, dimension, matches) AS (
    SELECT batch_date, 'verb',
        (SELECT count(*) FROM dim_verb d WHERE d.verb = f.verb)
    FROM fact_events f
    UNION ALL
    SELECT batch_date, 'object',
        (SELECT count(*) FROM dim_object d WHERE d.object_type = f.object)
    FROM fact_events f
    UNION ALL
    SELECT batch_date, 'product',
        (SELECT count(*) FROM dim_product d WHERE d.product_name = f.product)
    FROM fact_events f
    UNION ALL
    SELECT batch_date, 'user',
        (SELECT count(*) FROM dim_user_type2 d
         WHERE d.user_id = f.user_id
            AND d.effective_date <= f.time_stamp AND f.time_stamp <= d.expiration_date)
    FROM fact_events f
)
SELECT batch_date, dimension,
    count(*) AS fact_rows,
    count(*) FILTER (matches = 0) AS unmatched_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows,
    CAST(sum(greatest(matches, 1)) AS BIGINT) AS joined_rows
FROM matched
GROUP BY ALL
