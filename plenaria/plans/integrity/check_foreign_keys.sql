SELECT DISTINCT * FROM (
    SELECT 'organizers', organizer_id, 'committee_id', committee_id
        FROM organizers ANTI JOIN committees USING (committee_id)
    UNION ALL SELECT 'conferences', conference_id, 'venue_id', venue_id
        FROM conferences ANTI JOIN venues USING (venue_id)
    UNION ALL SELECT 'sessions', session_id, 'conference_id', conference_id
        FROM sessions ANTI JOIN conferences USING (conference_id)
    UNION ALL SELECT 'sessions', session_id, 'coordinator_id', coordinator_id
        FROM sessions ANTI JOIN coordinators USING (coordinator_id)
    UNION ALL SELECT 'agenda', entry_id, 'session_id', session_id
        FROM agenda ANTI JOIN sessions USING (session_id) WHERE kind = 'talk'
    UNION ALL SELECT 'agenda', entry_id, 'session_id', session_id
        FROM agenda ANTI JOIN sessions USING (session_id) WHERE kind = 'extra'
    UNION ALL SELECT 'conference_links', seq, 'conference_id', conference_id
        FROM conference_links ANTI JOIN conferences USING (conference_id) WHERE kind = 'assignment'
    UNION ALL SELECT 'conference_links', seq, 'organizer_id', organizer_id
        FROM conference_links ANTI JOIN organizers USING (organizer_id) WHERE kind = 'assignment'
    UNION ALL SELECT 'conference_links', seq, 'conference_id', conference_id
        FROM conference_links ANTI JOIN conferences USING (conference_id) WHERE kind = 'hosting'
    UNION ALL SELECT 'conference_links', seq, 'venue_id', venue_id
        FROM conference_links ANTI JOIN venues USING (venue_id) WHERE kind = 'hosting'
    UNION ALL SELECT 'admissions', seq, 'session_id', session_id
        FROM admissions ANTI JOIN sessions USING (session_id)
    UNION ALL SELECT 'admissions', seq, 'participant_id', participant_id
        FROM admissions ANTI JOIN participants USING (participant_id)
) AS faults (table_name, row_id, column_name, missing_id)
WHERE missing_id IS NOT NULL
