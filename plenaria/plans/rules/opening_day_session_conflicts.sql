SELECT conference_id, count(*) AS n_sessions, count(*) FILTER (session_date = start_date) AS n_opening_day
FROM conferences
SEMI JOIN (SELECT * FROM conference_links WHERE kind = 'hosting') USING (conference_id, venue_id)
JOIN sessions USING (conference_id)
GROUP BY conference_id
HAVING n_sessions >= 2 AND n_opening_day >= 1
