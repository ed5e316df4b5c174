WITH asked AS (
    SELECT DISTINCT seq, conference_id FROM requests WHERE verb = 'report' AND entity = 'conference'
),
kept AS (
    SELECT * FROM admissions
    WHERE session_id IS NOT NULL AND participant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, participant_id ORDER BY seq) = 1
),
heads AS (
    SELECT conference_id,
           count(DISTINCT participant_id) AS n_participants,
           count(*) FILTER (lower(participant_flag) IN ('s', 'si', 'sì')) AS n_flagged
    FROM kept JOIN sessions USING (session_id)
    GROUP BY conference_id
),
extras AS (
    SELECT conference_id, sum(cost) AS extra_cost
    FROM (SELECT DISTINCT * FROM agenda WHERE kind = 'extra') JOIN sessions USING (session_id)
    GROUP BY conference_id
),
figures AS (
    SELECT * FROM conferences LEFT JOIN heads USING (conference_id) LEFT JOIN extras USING (conference_id)
)
SELECT seq, conference_id,
       CAST(coalesce(cost, 0) + coalesce(extra_cost, 0) AS BIGINT) AS total_cost,
       coalesce(n_participants, 0) AS n_participants,
       coalesce(n_flagged, 0) AS n_flagged
FROM asked LEFT JOIN figures USING (conference_id)
