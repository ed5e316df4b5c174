WITH inserts AS (
    SELECT DISTINCT seq, entity FROM requests WHERE verb = 'insert'
),
highest (entity, last_id) AS (
    SELECT 'venue', max(venue_id) FROM venues
    UNION ALL SELECT 'participant', max(participant_id) FROM participants
    UNION ALL SELECT 'conference', max(conference_id) FROM conferences
    UNION ALL SELECT 'session', max(session_id) FROM sessions
)
SELECT seq, entity, coalesce(last_id, 0) + row_number() OVER (PARTITION BY entity ORDER BY seq) AS assigned_id
FROM inserts JOIN highest USING (entity)
