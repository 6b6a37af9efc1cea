-- The last loaded row of each merge key, and all rows without an id.
SELECT * FROM fact_events
QUALIFY id IS NULL OR row_number() OVER (
    PARTITION BY id, batch_date
    ORDER BY elt_created_at DESC, time_stamp DESC, user_id DESC NULLS LAST, verb DESC NULLS LAST,
        object DESC NULLS LAST, product DESC NULLS LAST
) = 1
