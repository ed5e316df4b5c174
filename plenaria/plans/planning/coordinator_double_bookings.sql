WITH timed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(session_time, ' *([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])? *')
             THEN CAST(TRY_CAST(trim(session_time) AS TIME) AS VARCHAR) END AS session_time
    ) FROM sessions
)
SELECT coordinator_id, session_date, session_time, count(*) AS n_sessions,
       count(DISTINCT conference_id) AS n_conferences, min(session_id) AS first_session_id
FROM timed
WHERE coordinator_id IS NOT NULL AND session_date IS NOT NULL AND session_time IS NOT NULL
GROUP BY coordinator_id, session_date, session_time
HAVING count(*) >= 2
