WITH timed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(session_time, ' *([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])? *')
             THEN CAST(TRY_CAST(trim(session_time) AS TIME) AS VARCHAR) END AS session_time
    ) FROM sessions
),
contents AS (
    SELECT session_id,
           list(entry_id ORDER BY entry_id) FILTER (kind = 'talk') AS talk_ids,
           count(*) FILTER (kind = 'extra' AND lower(social_flag) IN ('s', 'si', 'sì')) AS n_social,
           count(*) FILTER (kind = 'extra' AND lower(break_flag) IN ('s', 'si', 'sì')) AS n_breaks
    FROM (SELECT DISTINCT * FROM agenda)
    GROUP BY session_id
),
heads AS (
    SELECT session_id, count(DISTINCT participant_id) AS n_admitted FROM admissions GROUP BY session_id
)
SELECT session_id, conference_id,
       CAST(row_number() OVER (
           PARTITION BY conference_id ORDER BY session_date NULLS LAST, session_time NULLS LAST, session_id
       ) AS INTEGER) AS slot,
       last_name AS chair, coalesce(talk_ids, []) AS talk_ids,
       coalesce(n_social, 0) AS n_social, coalesce(n_breaks, 0) AS n_breaks, coalesce(n_admitted, 0) AS n_admitted
FROM timed
JOIN conferences USING (conference_id)
LEFT JOIN coordinators USING (coordinator_id)
LEFT JOIN contents USING (session_id)
LEFT JOIN heads USING (session_id)
