WITH visits AS (
    SELECT DISTINCT conference_id, participant_id
    FROM admissions JOIN sessions USING (session_id) JOIN conferences USING (conference_id)
    WHERE participant_id IS NOT NULL
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY conference_id) AS size FROM visits
)
SELECT a.conference_id AS conference_a, b.conference_id AS conference_b,
       count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (participant_id)
WHERE a.conference_id < b.conference_id
GROUP BY a.conference_id, b.conference_id, a.size, b.size
HAVING count(*) >= 5
