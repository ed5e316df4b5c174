WITH tidied AS (
    SELECT *,
           regexp_replace(lower(trim(street, ' ')), ' +', ' ', 'g') AS spelling,
           regexp_replace(lower(trim(city, ' ')), ' +', ' ', 'g') AS town
    FROM venues
),
pairs AS (
    SELECT a.venue_id AS venue_a, b.venue_id AS venue_b, a.spelling AS x, b.spelling AS y,
           a.street = b.street AND a.city = b.city AS is_exact,
           unnest(range(length(a.spelling) + 1)) AS cut
    FROM tidied a JOIN tidied b USING (street_number, town)
    WHERE a.venue_id < b.venue_id AND town <> '' AND a.spelling <> '' AND b.spelling <> ''
)
SELECT DISTINCT venue_a, venue_b, CAST(x <> y AS INTEGER) AS edits, is_exact
FROM pairs
WHERE left(x, cut) = left(y, cut)
  AND (substr(x, cut + 2) IN (substr(y, cut + 1), substr(y, cut + 2)) OR substr(x, cut + 1) = substr(y, cut + 2))
