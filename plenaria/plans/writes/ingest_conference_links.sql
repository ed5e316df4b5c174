WITH links AS (
    SELECT DISTINCT *, CASE kind WHEN 'assignment' THEN organizer_id ELSE venue_id END AS other_id
    FROM conference_links
)
SELECT seq,
       CASE
           WHEN kind NOT IN ('assignment', 'hosting') THEN 'accepted'
           WHEN conference_id IS NULL OR other_id IS NULL THEN 'missing'
           WHEN conference_id NOT IN (SELECT conference_id FROM conferences) THEN 'orphan'
           WHEN kind = 'assignment' AND other_id NOT IN (SELECT organizer_id FROM organizers) THEN 'orphan'
           WHEN kind = 'hosting' AND other_id NOT IN (SELECT venue_id FROM venues) THEN 'orphan'
           WHEN seq > min(seq) OVER (PARTITION BY kind, conference_id, other_id) THEN 'duplicate'
           ELSE 'accepted'
       END AS outcome
FROM links
