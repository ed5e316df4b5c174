WITH asked AS (
    SELECT seq, entity,
           CASE entity
               WHEN 'venue' THEN venue_id
               WHEN 'committee' THEN committee_id
               WHEN 'coordinator' THEN coordinator_id
               WHEN 'organizer' THEN organizer_id
               WHEN 'participant' THEN participant_id
               WHEN 'conference' THEN conference_id
               WHEN 'session' THEN session_id
           END AS id
    FROM requests WHERE verb = 'delete'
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
    UNION ALL SELECT 'session', session_id FROM agenda WHERE kind IN ('talk', 'extra')
    UNION ALL SELECT 'session', session_id FROM admissions
    UNION ALL SELECT 'conference', conference_id FROM conference_links WHERE kind = 'assignment'
    UNION ALL SELECT 'venue', venue_id FROM conference_links WHERE kind = 'hosting'
),
cascading (entity, id, table_name, row_id) AS (
    SELECT 'conference', conference_id, 'sessions', session_id FROM sessions
    UNION ALL SELECT 'coordinator', coordinator_id, 'sessions', session_id FROM sessions
    UNION ALL SELECT 'participant', participant_id, 'admissions', seq FROM admissions
    UNION ALL SELECT 'organizer', organizer_id, 'conference_links', seq FROM conference_links WHERE kind = 'assignment'
    UNION ALL SELECT 'conference', conference_id, 'conference_links', seq FROM conference_links WHERE kind = 'hosting'
),
blocked AS (
    SELECT entity, id FROM restricting
    UNION
    SELECT entity, id FROM cascading
    WHERE table_name = 'sessions' AND row_id IN (SELECT id FROM restricting WHERE entity = 'session')
),
granted AS (
    SELECT * FROM asked SEMI JOIN stored USING (entity, id) ANTI JOIN blocked USING (entity, id)
),
removed AS (
    SELECT table_name, row_id, seq FROM granted JOIN cascading USING (entity, id)
    UNION ALL
    SELECT entity || 's', id, seq FROM granted
)
SELECT table_name, row_id, min(seq) AS request_seq FROM removed GROUP BY table_name, row_id
