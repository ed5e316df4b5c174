SELECT DISTINCT * FROM (
    SELECT 'venues', venue_id, 'street' FROM venues WHERE street IS NULL
    UNION ALL SELECT 'venues', venue_id, 'street_number' FROM venues WHERE street_number IS NULL
    UNION ALL SELECT 'venues', venue_id, 'city' FROM venues WHERE city IS NULL
    UNION ALL SELECT 'committees', committee_id, 'committee_type' FROM committees WHERE committee_type IS NULL
    UNION ALL SELECT 'committees', committee_id, 'committee_name' FROM committees WHERE committee_name IS NULL
    UNION ALL SELECT 'coordinators', coordinator_id, 'first_name' FROM coordinators WHERE first_name IS NULL
    UNION ALL SELECT 'coordinators', coordinator_id, 'last_name' FROM coordinators WHERE last_name IS NULL
    UNION ALL SELECT 'coordinators', coordinator_id, 'birth_date' FROM coordinators WHERE birth_date IS NULL
    UNION ALL SELECT 'participants', participant_id, 'first_name' FROM participants WHERE first_name IS NULL
    UNION ALL SELECT 'participants', participant_id, 'street_number' FROM participants
        WHERE street_number IS NULL
    UNION ALL SELECT 'participants', participant_id, 'last_name' FROM participants WHERE last_name IS NULL
    UNION ALL SELECT 'organizers', organizer_id, 'first_name' FROM organizers WHERE first_name IS NULL
    UNION ALL SELECT 'organizers', organizer_id, 'street_number' FROM organizers WHERE street_number IS NULL
    UNION ALL SELECT 'organizers', organizer_id, 'last_name' FROM organizers WHERE last_name IS NULL
    UNION ALL SELECT 'organizers', organizer_id, 'committee_id' FROM organizers WHERE committee_id IS NULL
    UNION ALL SELECT 'conferences', conference_id, 'description' FROM conferences WHERE description IS NULL
    UNION ALL SELECT 'conferences', conference_id, 'funder' FROM conferences WHERE funder IS NULL
    UNION ALL SELECT 'conferences', conference_id, 'cost' FROM conferences WHERE cost IS NULL
    UNION ALL SELECT 'conferences', conference_id, 'start_date' FROM conferences WHERE start_date IS NULL
    UNION ALL SELECT 'conferences', conference_id, 'end_date' FROM conferences WHERE end_date IS NULL
    UNION ALL SELECT 'conferences', conference_id, 'venue_id' FROM conferences WHERE venue_id IS NULL
    UNION ALL SELECT 'sessions', session_id, 'session_date' FROM sessions WHERE session_date IS NULL
    UNION ALL SELECT 'sessions', session_id, 'session_time' FROM sessions WHERE session_time IS NULL
    UNION ALL SELECT 'sessions', session_id, 'conference_id' FROM sessions WHERE conference_id IS NULL
    UNION ALL SELECT 'sessions', session_id, 'coordinator_id' FROM sessions WHERE coordinator_id IS NULL
    UNION ALL SELECT 'agenda', entry_id, 'session_id' FROM agenda WHERE kind = 'talk' AND session_id IS NULL
    UNION ALL SELECT 'agenda', entry_id, 'description' FROM agenda WHERE kind = 'talk' AND description IS NULL
    UNION ALL SELECT 'agenda', entry_id, 'session_id' FROM agenda WHERE kind = 'extra' AND session_id IS NULL
    UNION ALL SELECT 'agenda', entry_id, 'description' FROM agenda WHERE kind = 'extra' AND description IS NULL
    UNION ALL SELECT 'conference_links', seq, 'conference_id' FROM conference_links
        WHERE kind = 'assignment' AND conference_id IS NULL
    UNION ALL SELECT 'conference_links', seq, 'organizer_id' FROM conference_links
        WHERE kind = 'assignment' AND organizer_id IS NULL
    UNION ALL SELECT 'conference_links', seq, 'conference_id' FROM conference_links
        WHERE kind = 'hosting' AND conference_id IS NULL
    UNION ALL SELECT 'conference_links', seq, 'venue_id' FROM conference_links
        WHERE kind = 'hosting' AND venue_id IS NULL
    UNION ALL SELECT 'admissions', seq, 'session_id' FROM admissions WHERE session_id IS NULL
    UNION ALL SELECT 'admissions', seq, 'participant_id' FROM admissions WHERE participant_id IS NULL
    UNION ALL SELECT 'admissions', seq, 'participant_flag' FROM admissions WHERE participant_flag IS NULL
    UNION ALL SELECT 'admissions', seq, 'keynote_flag' FROM admissions WHERE keynote_flag IS NULL
) AS faults (table_name, row_id, column_name)
