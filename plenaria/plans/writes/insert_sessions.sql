WITH sent AS (
    SELECT DISTINCT * EXCLUDE (payload), payload.* FROM requests WHERE verb = 'insert' AND entity = 'session'
),
typed AS (
    SELECT seq, conference_id, coordinator_id,
           CASE WHEN regexp_full_match(session_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND NOT contains(session_date, '0000-')
                THEN TRY_CAST(session_date AS DATE) END AS on_day,
           CASE WHEN regexp_full_match(session_time, ' *([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])? *')
                THEN CAST(TRY_CAST(trim(session_time) AS TIME) AS VARCHAR) END AS at_time,
           (SELECT coalesce(max(session_id), 0) FROM sessions) + row_number() OVER (ORDER BY seq) AS drawn
    FROM sent
),
judged AS (
    SELECT *,
           CASE
               WHEN on_day IS NULL OR at_time IS NULL THEN 'invalid'
               WHEN (conference_id IN (SELECT conference_id FROM conferences)) IS NOT TRUE
                   THEN 'unknown_conference'
               WHEN (coordinator_id IN (SELECT coordinator_id FROM coordinators)) IS NOT TRUE
                   THEN 'unknown_coordinator'
               ELSE 'accepted'
           END AS outcome
    FROM typed
),
scheduled AS (
    SELECT conference_id, session_date FROM sessions
    UNION ALL
    SELECT conference_id, on_day FROM judged WHERE outcome = 'accepted'
),
opening AS (
    SELECT conference_id, count(*) AS n_sessions, count(*) FILTER (session_date = start_date) AS n_opening_day
    FROM conferences
    SEMI JOIN (SELECT * FROM conference_links WHERE kind = 'hosting') USING (conference_id, venue_id)
    JOIN scheduled USING (conference_id)
    GROUP BY conference_id
    HAVING n_sessions >= 2 AND n_opening_day >= 1
),
accepted AS (
    SELECT seq, drawn AS session_id, on_day AS session_date, at_time AS session_time,
           conference_id IN (SELECT conference_id FROM opening) AS opening_day_conflict
    FROM judged WHERE outcome = 'accepted'
)
SELECT seq, outcome, accepted.* EXCLUDE (seq) FROM judged LEFT JOIN accepted USING (seq)
