WITH active AS (
    SELECT DISTINCT participant_id, CAST(year(session_date) AS INTEGER) AS active_year
    FROM admissions JOIN sessions USING (session_id)
    WHERE participant_id IS NOT NULL AND session_date IS NOT NULL
),
firsts AS (
    SELECT participant_id, min(active_year) AS cohort_year FROM active GROUP BY participant_id
),
cohorts AS (
    SELECT cohort_year, count(*) AS size FROM firsts GROUP BY cohort_year
)
SELECT cohort_year, active_year, count(*) AS n_participants, count(*) / size AS share
FROM active JOIN firsts USING (participant_id) JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, active_year, size
