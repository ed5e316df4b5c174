WITH RECURSIVE tidied AS (
    SELECT participant_id, birth_date, lower(trim(COLUMNS('email|first_name|last_name'), ' ')) FROM participants
),
links (member, shared) AS (
    SELECT participant_id, [email] FROM tidied WHERE email <> ''
    UNION ALL
    SELECT participant_id, [first_name, last_name, CAST(birth_date AS VARCHAR)]
    FROM tidied WHERE first_name <> '' AND last_name <> '' AND birth_date IS NOT NULL
),
spokes AS (
    SELECT member, min(member) OVER (PARTITION BY shared) AS hub FROM links WHERE shared IS NOT NULL
),
edges (a, b) AS (
    SELECT member, hub FROM spokes UNION SELECT hub, member FROM spokes
),
reached (member, lowest) USING KEY (member) AS (
    SELECT participant_id, participant_id FROM participants
    UNION ALL
    SELECT b, min(changed.lowest)
    FROM reached changed JOIN edges ON changed.member = a JOIN recurring.reached known ON known.member = b
    WHERE changed.lowest < known.lowest
    GROUP BY b
),
people AS (
    SELECT lowest, count(DISTINCT member) AS n_records, count(DISTINCT session_id) AS n_sessions
    FROM reached LEFT JOIN admissions ON member = participant_id
    GROUP BY lowest
)
SELECT member AS participant_id, lowest AS survivor_id, n_records, n_sessions
FROM reached JOIN people USING (lowest)
