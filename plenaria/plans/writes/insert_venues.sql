WITH sent AS (
    SELECT DISTINCT * EXCLUDE (payload), payload.* FROM requests WHERE verb = 'insert' AND entity = 'venue'
),
typed AS (
    SELECT seq, left(street, 30) AS cut_street, left(city, 30) AS cut_city,
           length(rtrim(street, ' ')) <= 30 AND length(rtrim(city, ' ')) <= 30 AS fits,
           CASE WHEN regexp_full_match(street_number, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(street_number AS INTEGER) END AS number,
           (SELECT coalesce(max(venue_id), 0) FROM venues) + row_number() OVER (ORDER BY seq) AS drawn
    FROM sent
),
checked AS (
    SELECT *, coalesce(fits AND number BETWEEN 1 AND 999, false) AS sound FROM typed
),
judged AS (
    SELECT *,
           CASE
               WHEN NOT sound THEN 'invalid'
               WHEN EXISTS (
                   SELECT 1 FROM venues WHERE street = cut_street AND street_number = number AND city = cut_city
               ) THEN 'duplicate'
               WHEN seq > min(seq) OVER (PARTITION BY sound, cut_street, number, cut_city) THEN 'duplicate'
               ELSE 'accepted'
           END AS outcome
    FROM checked
)
SELECT seq, outcome, CASE WHEN outcome = 'accepted' THEN drawn END AS venue_id FROM judged
