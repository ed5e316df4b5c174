WITH RECURSIVE links (member, shared) AS (
    SELECT organizer_id, conference_id
    FROM conference_links SEMI JOIN organizers USING (organizer_id) SEMI JOIN conferences USING (conference_id)
    WHERE kind = 'assignment'
),
spokes AS (
    SELECT member, min(member) OVER (PARTITION BY shared) AS hub FROM links WHERE shared IS NOT NULL
),
edges (a, b) AS (
    SELECT member, hub FROM spokes UNION SELECT hub, member FROM spokes
),
reached (member, lowest) USING KEY (member) AS (
    SELECT organizer_id, organizer_id FROM organizers
    UNION ALL
    SELECT b, min(changed.lowest)
    FROM reached changed JOIN edges ON changed.member = a JOIN recurring.reached known ON known.member = b
    WHERE changed.lowest < known.lowest
    GROUP BY b
),
circles AS (
    SELECT lowest, count(DISTINCT member) AS n_organizers, count(DISTINCT shared) AS n_conferences
    FROM reached LEFT JOIN links USING (member)
    GROUP BY lowest
)
SELECT member AS organizer_id, lowest AS circle_id, n_organizers, n_conferences
FROM reached JOIN circles USING (lowest)
