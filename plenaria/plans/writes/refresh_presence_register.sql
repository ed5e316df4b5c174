SELECT participant_id, conference_id, session_date AS on_date,
       count(DISTINCT session_id) AS n_sessions, min(seq) AS first_seq
FROM admissions JOIN sessions USING (session_id)
WHERE participant_id IS NOT NULL AND conference_id IS NOT NULL AND session_date IS NOT NULL
GROUP BY participant_id, conference_id, session_date
