WITH RECURSIVE asked AS (
    SELECT DISTINCT seq, venue_id, payload.funder FROM requests WHERE verb = 'insert' AND entity = 'conference'
),
links (member, shared) AS (
    SELECT seq, 'venue ' || venue_id FROM asked UNION ALL SELECT seq, 'funder ' || funder FROM asked
),
spokes AS (
    SELECT member, min(member) OVER (PARTITION BY shared) AS hub FROM links WHERE shared IS NOT NULL
),
edges (a, b) AS (
    SELECT member, hub FROM spokes UNION SELECT hub, member FROM spokes
),
reached (member, lowest) USING KEY (member) AS (
    SELECT seq, seq FROM asked
    UNION ALL
    SELECT b, min(changed.lowest)
    FROM reached changed JOIN edges ON changed.member = a JOIN recurring.reached known ON known.member = b
    WHERE changed.lowest < known.lowest
    GROUP BY b
)
SELECT member AS seq, lowest AS group_seq, count(*) OVER (PARTITION BY lowest) AS group_size FROM reached
