WITH sent AS (
    SELECT DISTINCT * EXCLUDE (payload), payload.* FROM requests WHERE verb = 'upsert' AND entity = 'participant'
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
checked AS (
    SELECT *,
           (street_number IS NOT NULL AND number IS NULL) OR (birth_date IS NOT NULL AND born IS NULL) AS garbled
    FROM typed
),
tried AS (
    SELECT seq, r.participant_id, garbled, p.participant_id IS NULL AS unknown,
           list_max([length(rtrim(text, ' ')) FOR text IN [
               r.first_name, r.last_name, r.email, r.title, r.institution, ''
           ]]) > 30 AS sent_too_long,
           list_max([length(rtrim(text, ' ')) FOR text IN [
               coalesce(r.first_name, p.first_name), coalesce(r.last_name, p.last_name), coalesce(r.email, p.email),
               coalesce(r.title, p.title), coalesce(r.institution, p.institution), ''
           ]]) > 30 AS too_long,
           coalesce(r.first_name, p.first_name) IS NULL
               OR coalesce(r.last_name, p.last_name) IS NULL
               OR coalesce(r.number, p.street_number) IS NULL AS lacking
    FROM checked r LEFT JOIN participants p ON r.participant_id = p.participant_id
),
-- The first patch that passes mends every fault of the stored row, so later ones answer only for what they send.
ordered AS (
    SELECT *,
           seq > min(CASE WHEN NOT (garbled OR too_long OR lacking) THEN seq END) OVER (PARTITION BY participant_id)
               AS mended
    FROM tried
)
SELECT seq, participant_id,
       CASE
           WHEN unknown THEN 'not_found'
           WHEN garbled THEN 'unreadable'
           WHEN sent_too_long THEN 'too_long'
           WHEN mended THEN 'applied'
           WHEN too_long THEN 'too_long'
           WHEN lacking THEN 'missing'
           ELSE 'applied'
       END AS outcome
FROM ordered
