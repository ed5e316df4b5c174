WITH checked AS (
    SELECT DISTINCT *,
           CASE
               WHEN session_id IS NULL OR participant_id IS NULL
                 OR participant_flag IS NULL OR keynote_flag IS NULL THEN 'missing'
               WHEN length(rtrim(participant_flag, ' ')) > 2
                 OR length(rtrim(keynote_flag, ' ')) > 2 THEN 'too_long'
               WHEN session_id NOT IN (SELECT session_id FROM sessions) THEN 'unknown_session'
               WHEN participant_id NOT IN (SELECT participant_id FROM participants) THEN 'unknown_participant'
           END AS fault
    FROM admissions
)
SELECT session_id, participant_id, seq,
       left(participant_flag, 2) AS participant_flag, left(keynote_flag, 2) AS keynote_flag
FROM checked
WHERE fault IS NULL
QUALIFY seq = min(seq) OVER (PARTITION BY session_id, participant_id)
