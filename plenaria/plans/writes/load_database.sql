WITH checked_venues AS (
    SELECT DISTINCT *,
           CASE
               WHEN length(rtrim(street, ' ')) > 30
                 OR length(rtrim(city, ' ')) > 30 THEN 'too_long'
               WHEN street IS NULL OR street_number IS NULL OR city IS NULL THEN 'missing'
               WHEN street_number NOT BETWEEN 1 AND 999 THEN 'check'
           END AS fault
    FROM venues
),
judged_venues AS (
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER same_key > 1 THEN 'duplicate' END) AS reason
    FROM checked_venues
    WINDOW same_key AS (PARTITION BY fault, left(street, 30), street_number, left(city, 30) ORDER BY venue_id)
),
judged_committees AS (
    SELECT DISTINCT *,
           CASE
               WHEN length(rtrim(committee_type, ' ')) > 2
                 OR length(rtrim(committee_name, ' ')) > 30 THEN 'too_long'
               WHEN committee_type IS NULL OR committee_name IS NULL THEN 'missing'
               WHEN left(committee_type, 2) NOT IN ('sc', 'lo') THEN 'check'
           END AS reason
    FROM committees
),
judged_coordinators AS (
    SELECT DISTINCT *,
           CASE
               WHEN length(rtrim(first_name, ' ')) > 30
                 OR length(rtrim(last_name, ' ')) > 30 THEN 'too_long'
               WHEN first_name IS NULL OR last_name IS NULL OR birth_date IS NULL THEN 'missing'
               WHEN birth_date > DATE '2024-01-01' THEN 'check'
           END AS reason
    FROM coordinators
),
judged_participants AS (
    SELECT DISTINCT *,
           CASE
               WHEN length(rtrim(first_name, ' ')) > 30
                 OR length(rtrim(last_name, ' ')) > 30
                 OR length(rtrim(email, ' ')) > 30
                 OR length(rtrim(title, ' ')) > 30
                 OR length(rtrim(institution, ' ')) > 30 THEN 'too_long'
               WHEN first_name IS NULL OR street_number IS NULL OR last_name IS NULL THEN 'missing'
           END AS reason
    FROM participants
),
judged_organizers AS (
    SELECT DISTINCT *,
           CASE
               WHEN length(rtrim(first_name, ' ')) > 30
                 OR length(rtrim(last_name, ' ')) > 30
                 OR length(rtrim(email, ' ')) > 30
                 OR length(rtrim(title, ' ')) > 30
                 OR length(rtrim(institution, ' ')) > 30 THEN 'too_long'
               WHEN first_name IS NULL OR street_number IS NULL OR last_name IS NULL OR
                    committee_id IS NULL THEN 'missing'
               WHEN committee_id NOT IN (SELECT committee_id FROM judged_committees WHERE reason IS NULL)
                   THEN 'orphan'
           END AS reason
    FROM organizers
),
judged_conferences AS (
    SELECT DISTINCT *,
           CASE
               WHEN length(rtrim(sponsor, ' ')) > 30
                 OR length(rtrim(description, ' ')) > 100
                 OR length(rtrim(funder, ' ')) > 30 THEN 'too_long'
               WHEN description IS NULL OR funder IS NULL OR cost IS NULL OR start_date IS NULL
                    OR end_date IS NULL OR venue_id IS NULL THEN 'missing'
               WHEN cost < 0 THEN 'check'
               WHEN venue_id NOT IN (SELECT venue_id FROM judged_venues WHERE reason IS NULL)
                   THEN 'orphan'
           END AS reason
    FROM conferences
),
judged_sessions AS (
    SELECT DISTINCT *,
           CASE
               WHEN session_date IS NULL OR session_time IS NULL OR conference_id IS NULL OR
                    coordinator_id IS NULL THEN 'missing'
               WHEN NOT regexp_full_match(session_time, ' *([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])? *')
                   THEN 'check'
               WHEN conference_id NOT IN (SELECT conference_id FROM judged_conferences WHERE reason IS NULL)
                   THEN 'orphan'
               WHEN coordinator_id NOT IN (SELECT coordinator_id FROM judged_coordinators WHERE reason IS NULL)
                   THEN 'orphan'
           END AS reason
    FROM sessions
),
judged_talks AS (
    SELECT DISTINCT *,
           CASE
               WHEN length(rtrim(description, ' ')) > 100
                 OR length(rtrim(social_flag, ' ')) > 2
                 OR length(rtrim(break_flag, ' ')) > 2 THEN 'too_long'
               WHEN session_id IS NULL OR description IS NULL THEN 'missing'
               WHEN session_id NOT IN (SELECT session_id FROM judged_sessions WHERE reason IS NULL)
                   THEN 'orphan'
           END AS reason
    FROM agenda WHERE kind = 'talk'
),
judged_extras AS (
    SELECT DISTINCT *,
           CASE
               WHEN length(rtrim(description, ' ')) > 30
                 OR length(rtrim(social_flag, ' ')) > 2
                 OR length(rtrim(break_flag, ' ')) > 2 THEN 'too_long'
               WHEN session_id IS NULL OR description IS NULL THEN 'missing'
               WHEN session_id NOT IN (SELECT session_id FROM judged_sessions WHERE reason IS NULL)
                   THEN 'orphan'
           END AS reason
    FROM agenda WHERE kind = 'extra'
),
checked_assignments AS (
    SELECT DISTINCT *,
           CASE
               WHEN conference_id IS NULL OR organizer_id IS NULL THEN 'missing'
               WHEN conference_id NOT IN (SELECT conference_id FROM judged_conferences WHERE reason IS NULL)
                   THEN 'orphan'
               WHEN organizer_id NOT IN (SELECT organizer_id FROM judged_organizers WHERE reason IS NULL)
                   THEN 'orphan'
           END AS fault
    FROM conference_links WHERE kind = 'assignment'
),
judged_assignments AS (
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER same_key > 1 THEN 'duplicate' END) AS reason
    FROM checked_assignments
    WINDOW same_key AS (PARTITION BY fault, conference_id, organizer_id ORDER BY seq)
),
checked_hostings AS (
    SELECT DISTINCT *,
           CASE
               WHEN conference_id IS NULL OR venue_id IS NULL THEN 'missing'
               WHEN conference_id NOT IN (SELECT conference_id FROM judged_conferences WHERE reason IS NULL)
                   THEN 'orphan'
               WHEN venue_id NOT IN (SELECT venue_id FROM judged_venues WHERE reason IS NULL)
                   THEN 'orphan'
           END AS fault
    FROM conference_links WHERE kind = 'hosting'
),
judged_hostings AS (
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER same_key > 1 THEN 'duplicate' END) AS reason
    FROM checked_hostings
    WINDOW same_key AS (PARTITION BY fault, conference_id, venue_id ORDER BY seq)
),
checked_admissions AS (
    SELECT DISTINCT *,
           CASE
               WHEN length(rtrim(participant_flag, ' ')) > 2
                 OR length(rtrim(keynote_flag, ' ')) > 2 THEN 'too_long'
               WHEN session_id IS NULL OR participant_id IS NULL OR participant_flag IS NULL OR
                    keynote_flag IS NULL THEN 'missing'
               WHEN session_id NOT IN (SELECT session_id FROM judged_sessions WHERE reason IS NULL)
                   THEN 'orphan'
               WHEN participant_id NOT IN (SELECT participant_id FROM judged_participants WHERE reason IS NULL)
                   THEN 'orphan'
           END AS fault
    FROM admissions
),
judged_admissions AS (
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER same_key > 1 THEN 'duplicate' END) AS reason
    FROM checked_admissions
    WINDOW same_key AS (PARTITION BY fault, session_id, participant_id ORDER BY seq)
)
SELECT * FROM (
    SELECT 'venues', venue_id, reason FROM judged_venues
    UNION ALL SELECT 'committees', committee_id, reason FROM judged_committees
    UNION ALL SELECT 'coordinators', coordinator_id, reason FROM judged_coordinators
    UNION ALL SELECT 'participants', participant_id, reason FROM judged_participants
    UNION ALL SELECT 'organizers', organizer_id, reason FROM judged_organizers
    UNION ALL SELECT 'conferences', conference_id, reason FROM judged_conferences
    UNION ALL SELECT 'sessions', session_id, reason FROM judged_sessions
    UNION ALL SELECT 'agenda', entry_id, reason FROM judged_talks
    UNION ALL SELECT 'agenda', entry_id, reason FROM judged_extras
    UNION ALL SELECT 'conference_links', seq, reason FROM judged_assignments
    UNION ALL SELECT 'conference_links', seq, reason FROM judged_hostings
    UNION ALL SELECT 'admissions', seq, reason FROM judged_admissions
) AS faults (table_name, row_id, reason)
WHERE reason IS NOT NULL
