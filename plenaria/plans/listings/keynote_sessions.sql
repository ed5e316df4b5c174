SELECT session_id, conference_id, session_date
FROM sessions
WHERE session_id IN (SELECT session_id FROM admissions WHERE lower(keynote_flag) IN ('s', 'si', 'sì'))
