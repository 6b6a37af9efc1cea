-- The type, rows and nulls of each column of the star schema's five tables.
WITH filled AS (
    SELECT 'dim_product' AS table_name, (SELECT count(*) FROM dim_product) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_product) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_object' AS table_name, (SELECT count(*) FROM dim_object) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_object) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_verb' AS table_name, (SELECT count(*) FROM dim_verb) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_verb) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_user_type2' AS table_name, (SELECT count(*) FROM dim_user_type2) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_user_type2) ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_events' AS table_name, (SELECT count(*) FROM fact_events) AS row_count, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM fact_events) ON COLUMNS(*))
)
SELECT f.table_name, c.column_name,
    CASE c.data_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(c.data_type)
    END AS data_type,
    f.row_count,
    f.row_count - f.value AS null_count
FROM filled f
JOIN information_schema.columns c ON c.table_name = f.table_name AND c.column_name = f.name
