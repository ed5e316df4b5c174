WITH kept AS (
    SELECT * FROM admissions
    WHERE session_id IS NOT NULL AND participant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, participant_id ORDER BY seq) = 1
),
heads AS (
    SELECT conference_id,
           count(DISTINCT participant_id) AS n_participants,
           count(*) FILTER (lower(participant_flag) IN ('s', 'si', 'sì')) AS n_flagged
    FROM kept JOIN sessions USING (session_id)
    GROUP BY conference_id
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
),
extras AS (
    SELECT conference_id, sum(cost) AS extra_cost
    FROM (SELECT DISTINCT * FROM agenda WHERE kind = 'extra') JOIN sessions USING (session_id)
    GROUP BY conference_id
)
SELECT conference_id,
       (SELECT count(*) FROM sessions s WHERE s.conference_id = c.conference_id) AS n_sessions,
       coalesce(n_participants, 0) AS n_participants,
       coalesce(n_flagged, 0) AS n_flagged,
       CAST(coalesce(cost, 0) + coalesce(extra_cost, 0) AS BIGINT) AS total_cost,
       coordinator_id AS top_coordinator_id,
       mean_age
FROM conferences c
LEFT JOIN heads USING (conference_id)
LEFT JOIN extras USING (conference_id)
LEFT JOIN chairs USING (conference_id)
LEFT JOIN ages USING (conference_id)
