SELECT conference_id, count(DISTINCT participant_id) AS n_participants
FROM conferences LEFT JOIN sessions USING (conference_id) LEFT JOIN admissions USING (session_id)
GROUP BY conference_id
