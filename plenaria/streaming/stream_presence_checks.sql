WITH questions AS (
    SELECT DISTINCT seq, participant_id, conference_id, sent_at,
           CASE WHEN regexp_full_match(payload.on_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND NOT contains(payload.on_date, '0000-')
                THEN TRY_CAST(payload.on_date AS DATE) END AS on_date
    FROM requests WHERE verb = 'presence'
),
bookings AS (
    SELECT participant_id, conference_id, session_date AS on_date, session_id, admitted_at
    FROM admissions JOIN sessions USING (session_id) JOIN conferences USING (conference_id)
)
SELECT seq,
       CASE
           WHEN participant_id IS NULL OR conference_id IS NULL OR on_date IS NULL THEN 'invalid'
           WHEN bool_or(admitted_at <= sent_at) THEN 'present'
           WHEN count(session_id) > 0 THEN 'admitted_later'
           ELSE 'absent'
       END AS answer
FROM questions LEFT JOIN bookings USING (participant_id, conference_id, on_date)
GROUP BY seq, participant_id, conference_id, on_date
