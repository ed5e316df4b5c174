SELECT DISTINCT table_name, row_id, column_name, CAST(length(rtrim(content, ' ')) AS INTEGER) AS n_chars, max_chars
FROM (
    SELECT 'venues', venue_id, 'street', street, 30 FROM venues
    UNION ALL SELECT 'venues', venue_id, 'city', city, 30 FROM venues
    UNION ALL SELECT 'committees', committee_id, 'committee_type', committee_type, 2 FROM committees
    UNION ALL SELECT 'committees', committee_id, 'committee_name', committee_name, 30 FROM committees
    UNION ALL SELECT 'coordinators', coordinator_id, 'first_name', first_name, 30 FROM coordinators
    UNION ALL SELECT 'coordinators', coordinator_id, 'last_name', last_name, 30 FROM coordinators
    UNION ALL SELECT 'participants', participant_id, 'first_name', first_name, 30 FROM participants
    UNION ALL SELECT 'participants', participant_id, 'last_name', last_name, 30 FROM participants
    UNION ALL SELECT 'participants', participant_id, 'email', email, 30 FROM participants
    UNION ALL SELECT 'participants', participant_id, 'title', title, 30 FROM participants
    UNION ALL SELECT 'participants', participant_id, 'institution', institution, 30 FROM participants
    UNION ALL SELECT 'organizers', organizer_id, 'first_name', first_name, 30 FROM organizers
    UNION ALL SELECT 'organizers', organizer_id, 'last_name', last_name, 30 FROM organizers
    UNION ALL SELECT 'organizers', organizer_id, 'email', email, 30 FROM organizers
    UNION ALL SELECT 'organizers', organizer_id, 'title', title, 30 FROM organizers
    UNION ALL SELECT 'organizers', organizer_id, 'institution', institution, 30 FROM organizers
    UNION ALL SELECT 'conferences', conference_id, 'sponsor', sponsor, 30 FROM conferences
    UNION ALL SELECT 'conferences', conference_id, 'description', description, 100 FROM conferences
    UNION ALL SELECT 'conferences', conference_id, 'funder', funder, 30 FROM conferences
    UNION ALL SELECT 'agenda', entry_id, 'description', description, 100 FROM agenda WHERE kind = 'talk'
    UNION ALL SELECT 'agenda', entry_id, 'social_flag', social_flag, 2 FROM agenda WHERE kind = 'talk'
    UNION ALL SELECT 'agenda', entry_id, 'break_flag', break_flag, 2 FROM agenda WHERE kind = 'talk'
    UNION ALL SELECT 'agenda', entry_id, 'description', description, 30 FROM agenda WHERE kind = 'extra'
    UNION ALL SELECT 'agenda', entry_id, 'social_flag', social_flag, 2 FROM agenda WHERE kind = 'extra'
    UNION ALL SELECT 'agenda', entry_id, 'break_flag', break_flag, 2 FROM agenda WHERE kind = 'extra'
    UNION ALL SELECT 'admissions', seq, 'participant_flag', participant_flag, 2 FROM admissions
    UNION ALL SELECT 'admissions', seq, 'keynote_flag', keynote_flag, 2 FROM admissions
) AS texts (table_name, row_id, column_name, content, max_chars)
WHERE length(rtrim(content, ' ')) > max_chars
