WITH visits AS (
    SELECT DISTINCT conference_id, participant_id
    FROM admissions JOIN sessions USING (session_id) JOIN conferences USING (conference_id)
    WHERE participant_id IS NOT NULL
)
SELECT conference_id, count(*) AS n_people, avg(extract(year FROM age(DATE '2024-01-01', birth_date))) AS mean_age
FROM visits JOIN participants USING (participant_id)
WHERE email IS NOT NULL AND birth_date IS NOT NULL
GROUP BY conference_id
