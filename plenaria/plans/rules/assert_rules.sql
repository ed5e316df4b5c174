WITH overspent AS (
    SELECT funder, budget, CAST(coalesce(sum(cost), 0) AS BIGINT) AS spent, count(conference_id) AS n_conferences
    FROM funders LEFT JOIN conferences USING (funder)
    GROUP BY funder, budget
    HAVING spent > budget
),
teams AS (
    SELECT DISTINCT conference_id, organizer_id FROM conference_links
    WHERE kind = 'assignment' AND conference_id IS NOT NULL AND organizer_id IS NOT NULL
),
opening AS (
    SELECT conference_id, count(*) AS n_sessions, count(*) FILTER (session_date = start_date) AS n_opening_day
    FROM conferences
    SEMI JOIN (SELECT * FROM conference_links WHERE kind = 'hosting') USING (conference_id, venue_id)
    JOIN sessions USING (conference_id)
    GROUP BY conference_id
    HAVING n_sessions >= 2 AND n_opening_day >= 1
),
violations (rule_name, row_id) AS (
    SELECT DISTINCT 'required', venue_id FROM venues
        WHERE (street IS NULL OR street_number IS NULL OR city IS NULL)
    UNION ALL SELECT DISTINCT 'required', committee_id FROM committees
        WHERE (committee_type IS NULL OR committee_name IS NULL)
    UNION ALL SELECT DISTINCT 'required', coordinator_id FROM coordinators
        WHERE (first_name IS NULL OR last_name IS NULL OR birth_date IS NULL)
    UNION ALL SELECT DISTINCT 'required', participant_id FROM participants
        WHERE (first_name IS NULL OR street_number IS NULL OR last_name IS NULL)
    UNION ALL SELECT DISTINCT 'required', organizer_id FROM organizers
        WHERE (first_name IS NULL OR street_number IS NULL OR last_name IS NULL OR
               committee_id IS NULL)
    UNION ALL SELECT DISTINCT 'required', conference_id FROM conferences
        WHERE (description IS NULL OR funder IS NULL OR cost IS NULL OR start_date IS NULL OR
               end_date IS NULL OR venue_id IS NULL)
    UNION ALL SELECT DISTINCT 'required', session_id FROM sessions
        WHERE (session_date IS NULL OR session_time IS NULL OR conference_id IS NULL OR
               coordinator_id IS NULL)
    UNION ALL SELECT DISTINCT 'required', entry_id FROM agenda
        WHERE kind = 'talk' AND (session_id IS NULL OR description IS NULL)
    UNION ALL SELECT DISTINCT 'required', entry_id FROM agenda
        WHERE kind = 'extra' AND (session_id IS NULL OR description IS NULL)
    UNION ALL SELECT DISTINCT 'required', seq FROM conference_links
        WHERE kind = 'assignment' AND (conference_id IS NULL OR organizer_id IS NULL)
    UNION ALL SELECT DISTINCT 'required', seq FROM conference_links
        WHERE kind = 'hosting' AND (conference_id IS NULL OR venue_id IS NULL)
    UNION ALL SELECT DISTINCT 'required', seq FROM admissions
        WHERE (session_id IS NULL OR participant_id IS NULL OR participant_flag IS NULL OR
               keynote_flag IS NULL)
    UNION ALL SELECT DISTINCT 'width', venue_id FROM venues
        WHERE (length(rtrim(street, ' ')) > 30
            OR length(rtrim(city, ' ')) > 30)
    UNION ALL SELECT DISTINCT 'width', committee_id FROM committees
        WHERE (length(rtrim(committee_type, ' ')) > 2
            OR length(rtrim(committee_name, ' ')) > 30)
    UNION ALL SELECT DISTINCT 'width', coordinator_id FROM coordinators
        WHERE (length(rtrim(first_name, ' ')) > 30
            OR length(rtrim(last_name, ' ')) > 30)
    UNION ALL SELECT DISTINCT 'width', participant_id FROM participants
        WHERE (length(rtrim(first_name, ' ')) > 30
            OR length(rtrim(last_name, ' ')) > 30
            OR length(rtrim(email, ' ')) > 30
            OR length(rtrim(title, ' ')) > 30
            OR length(rtrim(institution, ' ')) > 30)
    UNION ALL SELECT DISTINCT 'width', organizer_id FROM organizers
        WHERE (length(rtrim(first_name, ' ')) > 30
            OR length(rtrim(last_name, ' ')) > 30
            OR length(rtrim(email, ' ')) > 30
            OR length(rtrim(title, ' ')) > 30
            OR length(rtrim(institution, ' ')) > 30)
    UNION ALL SELECT DISTINCT 'width', conference_id FROM conferences
        WHERE (length(rtrim(sponsor, ' ')) > 30
            OR length(rtrim(description, ' ')) > 100
            OR length(rtrim(funder, ' ')) > 30)
    UNION ALL SELECT DISTINCT 'width', entry_id FROM agenda
        WHERE kind = 'talk' AND (length(rtrim(description, ' ')) > 100
            OR length(rtrim(social_flag, ' ')) > 2
            OR length(rtrim(break_flag, ' ')) > 2)
    UNION ALL SELECT DISTINCT 'width', entry_id FROM agenda
        WHERE kind = 'extra' AND (length(rtrim(description, ' ')) > 30
            OR length(rtrim(social_flag, ' ')) > 2
            OR length(rtrim(break_flag, ' ')) > 2)
    UNION ALL SELECT DISTINCT 'width', seq FROM admissions
        WHERE (length(rtrim(participant_flag, ' ')) > 2
            OR length(rtrim(keynote_flag, ' ')) > 2)
    UNION ALL SELECT DISTINCT 'check', venue_id FROM venues
        WHERE (street_number NOT BETWEEN 1 AND 999)
    UNION ALL SELECT DISTINCT 'check', committee_id FROM committees
        WHERE (committee_type NOT IN ('sc', 'lo'))
    UNION ALL SELECT DISTINCT 'check', coordinator_id FROM coordinators
        WHERE (birth_date > DATE '2024-01-01')
    UNION ALL SELECT DISTINCT 'check', conference_id FROM conferences
        WHERE (cost < 0)
    UNION ALL SELECT DISTINCT 'check', session_id FROM sessions
        WHERE (NOT regexp_full_match(session_time, ' *([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])? *'))
    UNION ALL SELECT DISTINCT 'reference', organizer_id FROM organizers
        WHERE (
            committee_id IS NOT NULL AND committee_id NOT IN (SELECT committee_id FROM committees))
    UNION ALL SELECT DISTINCT 'reference', conference_id FROM conferences
        WHERE (
            venue_id IS NOT NULL AND venue_id NOT IN (SELECT venue_id FROM venues))
    UNION ALL SELECT DISTINCT 'reference', session_id FROM sessions
        WHERE (
            conference_id IS NOT NULL AND conference_id NOT IN (SELECT conference_id FROM conferences)
            OR coordinator_id IS NOT NULL AND coordinator_id NOT IN (SELECT coordinator_id FROM coordinators))
    UNION ALL SELECT DISTINCT 'reference', entry_id FROM agenda
        WHERE kind = 'talk' AND (
            session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions))
    UNION ALL SELECT DISTINCT 'reference', entry_id FROM agenda
        WHERE kind = 'extra' AND (
            session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions))
    UNION ALL SELECT DISTINCT 'reference', seq FROM conference_links
        WHERE kind = 'assignment' AND (
            conference_id IS NOT NULL AND conference_id NOT IN (SELECT conference_id FROM conferences)
            OR organizer_id IS NOT NULL AND organizer_id NOT IN (SELECT organizer_id FROM organizers))
    UNION ALL SELECT DISTINCT 'reference', seq FROM conference_links
        WHERE kind = 'hosting' AND (
            conference_id IS NOT NULL AND conference_id NOT IN (SELECT conference_id FROM conferences)
            OR venue_id IS NOT NULL AND venue_id NOT IN (SELECT venue_id FROM venues))
    UNION ALL SELECT DISTINCT 'reference', seq FROM admissions
        WHERE (
            session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions)
            OR participant_id IS NOT NULL AND participant_id NOT IN (SELECT participant_id FROM participants))
    UNION ALL SELECT DISTINCT 'key', a.venue_id
        FROM venues a JOIN venues b USING (street, street_number, city)
        WHERE b.venue_id < a.venue_id
    UNION ALL SELECT DISTINCT 'key', a.seq
        FROM conference_links a JOIN conference_links b USING (kind, conference_id, organizer_id)
        WHERE kind = 'assignment' AND b.seq < a.seq
    UNION ALL SELECT DISTINCT 'key', a.seq
        FROM conference_links a JOIN conference_links b USING (kind, conference_id, venue_id)
        WHERE kind = 'hosting' AND b.seq < a.seq
    UNION ALL SELECT DISTINCT 'key', a.seq
        FROM admissions a JOIN admissions b USING (session_id, participant_id)
        WHERE b.seq < a.seq
    UNION ALL SELECT DISTINCT 'venue_overlap', a.conference_id
        FROM conferences a JOIN conferences b USING (venue_id)
        WHERE a.conference_id <> b.conference_id AND b.start_date <= a.end_date AND b.end_date >= a.start_date
    UNION ALL SELECT 'over_budget', 0 FROM overspent
    UNION ALL SELECT 'no_admission', participant_id FROM participants ANTI JOIN admissions USING (participant_id)
    UNION ALL SELECT 'large_team', conference_id FROM teams JOIN conferences USING (conference_id)
        GROUP BY conference_id HAVING count(*) >= 4
    UNION ALL SELECT 'opening_day', conference_id FROM opening
),
rules AS (
    SELECT unnest([
        'required', 'width', 'check', 'reference', 'key',
        'venue_overlap', 'over_budget', 'no_admission', 'large_team', 'opening_day'
    ]) AS rule_name
)
SELECT rule_name, count(row_id) AS n_violations, count(row_id) = 0 AS passed
FROM rules LEFT JOIN violations USING (rule_name)
GROUP BY rule_name
