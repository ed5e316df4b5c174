WITH asked AS (
    SELECT DISTINCT seq, entity,
           CASE entity
               WHEN 'venue' THEN venue_id
               WHEN 'committee' THEN committee_id
               WHEN 'coordinator' THEN coordinator_id
               WHEN 'organizer' THEN organizer_id
               WHEN 'participant' THEN participant_id
               WHEN 'conference' THEN conference_id
               WHEN 'session' THEN session_id
           END AS id,
           CASE entity
               WHEN 'venue' THEN new_venue_id
               WHEN 'committee' THEN new_committee_id
               WHEN 'coordinator' THEN new_coordinator_id
               WHEN 'organizer' THEN new_organizer_id
               WHEN 'participant' THEN new_participant_id
               WHEN 'conference' THEN new_conference_id
               WHEN 'session' THEN new_session_id
           END AS new_id
    FROM requests
    WHERE verb = 'rekey'
      AND entity IN ('venue', 'committee', 'coordinator', 'organizer', 'participant', 'conference', 'session')
),
stored (entity, id) AS (
    SELECT 'venue', venue_id FROM venues
    UNION ALL SELECT 'committee', committee_id FROM committees
    UNION ALL SELECT 'coordinator', coordinator_id FROM coordinators
    UNION ALL SELECT 'organizer', organizer_id FROM organizers
    UNION ALL SELECT 'participant', participant_id FROM participants
    UNION ALL SELECT 'conference', conference_id FROM conferences
    UNION ALL SELECT 'session', session_id FROM sessions
),
restricting (entity, id) AS (
    SELECT 'committee', committee_id FROM organizers
    UNION ALL SELECT 'venue', venue_id FROM conferences
    UNION ALL SELECT 'conference', conference_id FROM sessions
    UNION ALL SELECT 'session', session_id FROM agenda WHERE kind IN ('talk', 'extra')
    UNION ALL SELECT 'session', session_id FROM admissions
    UNION ALL SELECT 'conference', conference_id FROM conference_links WHERE kind = 'assignment'
    UNION ALL SELECT 'venue', venue_id FROM conference_links WHERE kind = 'hosting'
),
cascading (entity, id, table_name, row_id) AS (
    SELECT 'coordinator', coordinator_id, 'sessions', session_id FROM sessions
    UNION ALL SELECT 'participant', participant_id, 'admissions', seq FROM admissions
    UNION ALL SELECT 'organizer', organizer_id, 'conference_links', seq FROM conference_links WHERE kind = 'assignment'
    UNION ALL SELECT 'conference', conference_id, 'conference_links', seq FROM conference_links WHERE kind = 'hosting'
),
checked AS (
    SELECT *,
           CASE
               WHEN NOT EXISTS (SELECT 1 FROM stored s WHERE s.entity = a.entity AND s.id = a.id) THEN 'not_found'
               WHEN new_id IS NULL THEN 'invalid'
               WHEN new_id = id THEN 'unchanged'
               WHEN EXISTS (SELECT 1 FROM stored s WHERE s.entity = a.entity AND s.id = a.new_id) THEN 'taken'
               WHEN EXISTS (SELECT 1 FROM restricting r WHERE r.entity = a.entity AND r.id = a.id) THEN 'blocked'
           END AS fault
    FROM asked a
),
judged AS (
    SELECT *,
           CASE
               WHEN fault IS NOT NULL THEN fault
               WHEN seq > min(seq) OVER (PARTITION BY fault, entity, id) THEN 'conflict'
               WHEN seq > min(seq) OVER (PARTITION BY fault, entity, new_id) THEN 'conflict'
               ELSE 'applied'
           END AS outcome
    FROM checked
)
SELECT seq, entity, outcome, count(DISTINCT row_id) FILTER (outcome = 'applied') AS n_children
FROM judged LEFT JOIN cascading USING (entity, id)
GROUP BY seq, entity, outcome
