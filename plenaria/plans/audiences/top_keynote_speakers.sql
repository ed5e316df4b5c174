WITH kept AS (
    SELECT * FROM admissions
    WHERE session_id IS NOT NULL AND participant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, participant_id ORDER BY seq) = 1
),
seats AS (
    SELECT *, count(*) OVER (PARTITION BY session_id) - 1 AS listeners FROM kept
),
speakers AS (
    SELECT CAST(year(session_date) AS INTEGER) AS session_year, participant_id, last_name,
           count(*) AS n_keynotes, CAST(sum(listeners) AS BIGINT) AS audience
    FROM seats JOIN sessions USING (session_id) JOIN participants USING (participant_id)
    WHERE lower(keynote_flag) IN ('s', 'si', 'sì') AND session_date IS NOT NULL
    GROUP BY session_year, participant_id, last_name
)
SELECT session_year, CAST(row_number() OVER ranking AS INTEGER) AS place, * EXCLUDE (session_year)
FROM speakers
WINDOW ranking AS (PARTITION BY session_year ORDER BY n_keynotes DESC, audience DESC, participant_id)
QUALIFY place <= 10
