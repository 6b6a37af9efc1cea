-- The users' histories from their changes. A version's key is the place of its change among the
-- usable ones, in order of arrival.
WITH points AS (
    SELECT *, [first_name, last_name, email, user_type, grade_level, school_id] AS attributes,
        row_number() OVER (ORDER BY change_id) AS user_sk
    FROM user_changes
    WHERE user_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
),
remaining AS (
    SELECT * FROM points
    QUALIFY attributes
        IS DISTINCT FROM lag(attributes) OVER (PARTITION BY user_id ORDER BY changed_at)
)
SELECT user_id, changed_at AS effective_date, user_sk,
    first_name, last_name, email, user_type, grade_level, school_id,
    coalesce(lead(changed_at) OVER history, TIMESTAMP '9999-12-31 23:59:59') AS expiration_date,
    lead(changed_at) OVER history IS NULL AS is_current
FROM remaining
WINDOW history AS (PARTITION BY user_id ORDER BY changed_at)
