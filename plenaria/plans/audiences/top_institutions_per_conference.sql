WITH visits AS (
    SELECT DISTINCT conference_id, participant_id
    FROM admissions JOIN sessions USING (session_id) JOIN conferences USING (conference_id)
    WHERE participant_id IS NOT NULL
),
members AS (
    SELECT conference_id, lower(trim(institution, ' ')) AS institution
    FROM visits JOIN participants USING (participant_id)
)
SELECT conference_id,
       CAST(row_number() OVER (PARTITION BY conference_id ORDER BY count(*) DESC, institution) AS INTEGER)
           AS place,
       institution, count(*) AS n_participants,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY conference_id) AS DOUBLE) AS share
FROM members
WHERE institution <> ''
GROUP BY conference_id, institution
QUALIFY place <= 3
