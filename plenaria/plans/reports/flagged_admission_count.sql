WITH kept AS (
    SELECT * FROM admissions
    WHERE session_id IS NOT NULL AND participant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, participant_id ORDER BY seq) = 1
)
SELECT conference_id,
       count(*) FILTER (lower(participant_flag) IN ('s', 'si', 'sì')) AS n_flagged,
       count(*) FILTER (participant_flag = 'S') AS n_flagged_literal
FROM conferences LEFT JOIN sessions USING (conference_id) LEFT JOIN kept USING (session_id)
GROUP BY conference_id
