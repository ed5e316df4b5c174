SELECT conference_id, count(DISTINCT participant_id) AS n_participants,
       count(DISTINCT (session_id, participant_id)) AS n_admissions
FROM admissions JOIN sessions USING (session_id) JOIN conferences USING (conference_id)
WHERE participant_id IS NOT NULL
GROUP BY conference_id
