-- Per school, the users whom following the roster would add, expire, change and leave alone.
WITH stored AS (
    SELECT user_id, school_id,
        to_json([first_name, last_name, email, user_type, grade_level, school_id]) AS profile
    FROM dim_user_type2
    WHERE user_id IS NOT NULL AND is_current
    QUALIFY user_sk = max(user_sk) OVER (PARTITION BY user_id)
),
listed AS (
    SELECT user_id, school_id,
        to_json([first_name, last_name, email, user_type, grade_level, school_id]) AS profile
    FROM user_roster
    WHERE user_id IS NOT NULL
    QUALIFY roster_no = max(roster_no) OVER (PARTITION BY user_id)
)
SELECT CASE WHEN l.profile IS NULL THEN s.school_id ELSE l.school_id END AS school_id,
    count(*) FILTER (s.profile IS NULL) AS joining_users,
    count(*) FILTER (l.profile IS NULL) AS leaving_users,
    count(*) FILTER (s.profile <> l.profile) AS changed_users,
    count(*) FILTER (s.profile = l.profile) AS unchanged_users
FROM stored s FULL JOIN listed l USING (user_id)
GROUP BY 1
