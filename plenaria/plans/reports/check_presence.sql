WITH questions AS (
    SELECT DISTINCT seq, participant_id, conference_id,
           CASE WHEN regexp_full_match(payload.on_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND NOT contains(payload.on_date, '0000-')
                THEN TRY_CAST(payload.on_date AS DATE) END AS on_date
    FROM requests WHERE verb = 'presence'
),
answers AS (
    SELECT *, EXISTS (
        SELECT 1 FROM admissions a JOIN sessions s USING (session_id) JOIN conferences c USING (conference_id)
        WHERE a.participant_id = q.participant_id AND c.conference_id = q.conference_id AND s.session_date = q.on_date
    ) AS is_present
    FROM questions q
)
SELECT *,
       'Il partecipante ' || participant_id || CASE WHEN is_present THEN ' risulta' ELSE ' non risulta' END
           || ' registrato alla conferenza ' || conference_id || ' nella data ' || on_date AS message
FROM answers
