WITH teams AS (
    SELECT DISTINCT conference_id, organizer_id FROM conference_links
    WHERE kind = 'assignment' AND conference_id IS NOT NULL AND organizer_id IS NOT NULL
),
peers AS (
    SELECT *, count(*) OVER (PARTITION BY conference_id) - 1 AS n_peers FROM teams
)
SELECT conference_id, organizer_id, n_peers
FROM peers JOIN organizers USING (organizer_id) JOIN committees USING (committee_id)
WHERE n_peers >= 3
