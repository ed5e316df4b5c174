SELECT participant_id, count(DISTINCT session_id) AS n_sessions
FROM admissions
WHERE participant_id IS NOT NULL
GROUP BY participant_id
