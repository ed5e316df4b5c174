WITH visits AS (
    SELECT DISTINCT conference_id, participant_id
    FROM admissions JOIN sessions USING (session_id) JOIN conferences USING (conference_id)
    WHERE participant_id IS NOT NULL
),
placed AS (
    SELECT conference_id, participant_id, city, CAST(year(start_date) AS INTEGER) AS start_year
    FROM visits JOIN conferences USING (conference_id) JOIN venues USING (venue_id)
    WHERE start_date IS NOT NULL AND city IS NOT NULL
)
SELECT ['city_year', 'city', 'year', 'total'][grouping(city, start_year) + 1] AS grain, city, start_year,
       count(*) AS n_visits,
       count(DISTINCT conference_id) AS n_conferences,
       count(DISTINCT participant_id) AS n_participants
FROM placed
GROUP BY CUBE (city, start_year)
