WITH chairs AS (
    SELECT conference_id, coordinator_id, count(*) AS n_sessions
    FROM sessions JOIN coordinators USING (coordinator_id)
    GROUP BY conference_id, coordinator_id
    QUALIFY row_number() OVER (PARTITION BY conference_id ORDER BY count(*) DESC, coordinator_id) = 1
)
SELECT conference_id, coordinator_id, first_name, last_name, birth_date, coalesce(n_sessions, 0) AS n_sessions
FROM conferences LEFT JOIN chairs USING (conference_id) LEFT JOIN coordinators USING (coordinator_id)
