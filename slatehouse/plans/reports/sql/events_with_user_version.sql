-- Each event with the versions valid at its time, their end excluded.
SELECT id, e.user_id, time_stamp, user_sk, user_type, grade_level, school_id
FROM fact_events e
LEFT JOIN dim_user_type2 d
    ON d.user_id = e.user_id AND effective_date <= time_stamp AND time_stamp < expiration_date
