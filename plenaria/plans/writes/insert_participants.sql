WITH sent AS (
    SELECT DISTINCT * EXCLUDE (payload), payload.* FROM requests WHERE verb = 'insert' AND entity = 'participant'
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(street_number, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(street_number AS INTEGER) END AS number,
           CASE WHEN regexp_full_match(birth_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND NOT contains(birth_date, '0000-')
                THEN TRY_CAST(birth_date AS DATE) END AS born
    FROM sent
),
judged AS (
    SELECT seq, participant_id,
           CASE
               WHEN street_number IS NOT NULL AND number IS NULL THEN 'unreadable'
               WHEN birth_date IS NOT NULL AND born IS NULL THEN 'unreadable'
               WHEN length(rtrim(first_name, ' ')) > 30
                 OR length(rtrim(last_name, ' ')) > 30
                 OR length(rtrim(email, ' ')) > 30
                 OR length(rtrim(title, ' ')) > 30
                 OR length(rtrim(institution, ' ')) > 30 THEN 'too_long'
               WHEN first_name IS NULL OR last_name IS NULL OR number IS NULL THEN 'missing'
               ELSE 'accepted'
           END AS outcome,
           left(first_name, 30) AS first_name, number AS street_number, left(last_name, 30) AS last_name,
           left(email, 30) AS email, left(title, 30) AS title, left(institution, 30) AS institution,
           born AS birth_date
    FROM typed
),
numbered AS (
    SELECT *,
           (SELECT coalesce(max(participant_id), 0) FROM participants) + row_number() OVER (ORDER BY seq) AS drawn
    FROM judged
),
accepted AS (
    SELECT * EXCLUDE (outcome, drawn) REPLACE (drawn AS participant_id) FROM numbered WHERE outcome = 'accepted'
)
SELECT seq, outcome, accepted.* EXCLUDE (seq) FROM judged LEFT JOIN accepted USING (seq)
