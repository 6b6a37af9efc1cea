-- The fact table with values corrected that miss their dimension by case or padding.
WITH respelled AS (
    SELECT *,
        coalesce(
            (SELECT min(d.verb) FROM dim_verb d WHERE d.verb = f.verb),
            (SELECT min(d.verb) FROM dim_verb d
             WHERE d.verb = lower(trim(f.verb, ' ' || chr(160)))),
            f.verb
        ) AS new_verb,
        coalesce(
            (SELECT min(d.object_type) FROM dim_object d WHERE d.object_type = f.object),
            (SELECT min(d.object_type) FROM dim_object d
             WHERE d.object_type = lower(trim(f.object, ' ' || chr(160)))),
            f.object
        ) AS new_object,
        coalesce(
            (SELECT min(d.product_name) FROM dim_product d WHERE d.product_name = f.product),
            (SELECT min(d.product_name) FROM dim_product d
             WHERE d.product_name = lower(trim(f.product, ' ' || chr(160)))),
            f.product
        ) AS new_product
    FROM fact_events f
)
SELECT id, user_id, new_verb AS verb, new_object AS object, new_product AS product,
    time_stamp, batch_date, elt_created_at,
    coalesce(new_verb <> r.verb OR new_object <> r.object OR new_product <> r.product, false)
        AS repaired
FROM respelled r
