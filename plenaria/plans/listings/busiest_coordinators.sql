SELECT coordinator_id, last_name, count(*) AS n_sessions
FROM sessions JOIN coordinators USING (coordinator_id)
GROUP BY coordinator_id, last_name
ORDER BY n_sessions DESC, coordinator_id
LIMIT 1
