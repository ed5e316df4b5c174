WITH asked AS (
    SELECT DISTINCT seq, conference_id FROM requests WHERE verb = 'report' AND entity = 'conference'
),
visits AS (
    SELECT DISTINCT conference_id, participant_id
    FROM admissions JOIN sessions USING (session_id) JOIN conferences USING (conference_id)
    WHERE participant_id IS NOT NULL
),
ages AS (
    SELECT conference_id, count(*) AS n_people, avg(extract(year FROM age(DATE '2024-01-01', birth_date))) AS mean_age
    FROM visits JOIN participants USING (participant_id)
    WHERE email IS NOT NULL AND birth_date IS NOT NULL
    GROUP BY conference_id
),
chairs AS (
    SELECT conference_id, coordinator_id, count(*) AS n_sessions
    FROM sessions JOIN coordinators USING (coordinator_id)
    GROUP BY conference_id, coordinator_id
    QUALIFY row_number() OVER (PARTITION BY conference_id ORDER BY count(*) DESC, coordinator_id) = 1
)
SELECT seq, conference_id, coordinator_id, last_name, n_sessions, mean_age
FROM asked
JOIN conferences USING (conference_id)
JOIN chairs USING (conference_id)
JOIN coordinators USING (coordinator_id)
LEFT JOIN ages USING (conference_id)
