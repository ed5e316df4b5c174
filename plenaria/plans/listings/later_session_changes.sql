SELECT later.session_id, conference_id, opening.session_id AS first_session_id
FROM sessions later JOIN sessions opening USING (conference_id)
WHERE opening.session_id IN (SELECT min(session_id) FROM sessions GROUP BY conference_id)
  AND (later.session_date <> opening.session_date OR later.coordinator_id <> opening.coordinator_id)
