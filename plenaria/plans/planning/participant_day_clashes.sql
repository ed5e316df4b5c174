SELECT participant_id, session_date AS on_date, count(DISTINCT venue_id) AS n_venues,
       count(DISTINCT conference_id) AS n_conferences, count(DISTINCT session_id) AS n_sessions
FROM admissions JOIN sessions USING (session_id) JOIN conferences USING (conference_id)
WHERE participant_id IS NOT NULL AND session_date IS NOT NULL AND venue_id IS NOT NULL
GROUP BY participant_id, session_date
HAVING count(DISTINCT venue_id) >= 2
