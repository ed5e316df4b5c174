SELECT conference_id, coordinator_id, last_name, count(*) AS n_sessions
FROM sessions JOIN coordinators USING (coordinator_id)
WHERE conference_id IS NOT NULL
GROUP BY conference_id, coordinator_id, last_name
HAVING count(*) >= 3
