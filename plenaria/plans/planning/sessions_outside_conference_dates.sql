SELECT session_id, conference_id,
       CAST(session_date - CASE WHEN session_date < start_date THEN start_date ELSE end_date END AS INTEGER)
           AS days_off
FROM sessions JOIN conferences USING (conference_id)
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND (session_date < start_date OR session_date > end_date)
