WITH teams AS (
    SELECT DISTINCT conference_id, organizer_id FROM conference_links
    WHERE kind = 'assignment' AND conference_id IS NOT NULL AND organizer_id IS NOT NULL
)
SELECT conference_id, start_date, organizer_id, last_name, committee_name
FROM teams
JOIN conferences USING (conference_id)
JOIN organizers USING (organizer_id)
JOIN committees USING (committee_id)
