SELECT session_id, count(*) AS n_entries, count(cost) AS n_priced
FROM (SELECT DISTINCT * FROM agenda)
WHERE session_id IS NOT NULL
GROUP BY session_id
