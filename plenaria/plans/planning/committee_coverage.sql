WITH teams AS (
    SELECT DISTINCT conference_id, organizer_id FROM conference_links
    WHERE kind = 'assignment' AND conference_id IS NOT NULL AND organizer_id IS NOT NULL
),
members AS (
    SELECT conference_id, organizer_id, c.committee_id, committee_type
    FROM teams JOIN organizers o USING (organizer_id) LEFT JOIN committees c ON o.committee_id = c.committee_id
)
SELECT conference_id, count(organizer_id) AS n_organizers, count(DISTINCT committee_id) AS n_committees,
       count(*) FILTER (committee_type = 'sc') AS n_scientific,
       count(*) FILTER (committee_type = 'lo') AS n_local,
       n_scientific > 0 AND n_local > 0 AS has_both
FROM conferences LEFT JOIN members USING (conference_id)
GROUP BY conference_id
