SELECT 'session_without_talk' AS rule_name, session_id AS row_id
FROM sessions ANTI JOIN (SELECT * FROM agenda WHERE kind = 'talk') USING (session_id)
UNION ALL
SELECT 'conference_without_session', conference_id FROM conferences ANTI JOIN sessions USING (conference_id)
UNION ALL
SELECT 'coordinator_without_session', coordinator_id FROM coordinators ANTI JOIN sessions USING (coordinator_id)
UNION ALL
SELECT 'committee_without_organizer', committee_id FROM committees ANTI JOIN organizers USING (committee_id)
