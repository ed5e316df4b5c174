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
),
keyed AS (
    SELECT *, min(seq) OVER (PARTITION BY fault, session_id, participant_id) AS first_seq FROM checked
)
SELECT seq,
       coalesce(fault, CASE WHEN seq = first_seq THEN 'accepted' ELSE 'duplicate' END) AS outcome,
       CASE WHEN fault IS NULL THEN first_seq END AS kept_seq
FROM keyed
