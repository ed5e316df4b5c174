WITH stored (table_name, row_id, content) AS (
    SELECT 'venues', CAST(venue_id AS VARCHAR), CAST(t AS VARCHAR) FROM venues t
    UNION ALL SELECT 'committees', CAST(committee_id AS VARCHAR), CAST(t AS VARCHAR) FROM committees t
    UNION ALL SELECT 'coordinators', CAST(coordinator_id AS VARCHAR), CAST(t AS VARCHAR) FROM coordinators t
    UNION ALL SELECT 'participants', CAST(participant_id AS VARCHAR), CAST(t AS VARCHAR) FROM participants t
    UNION ALL SELECT 'organizers', CAST(organizer_id AS VARCHAR), CAST(t AS VARCHAR) FROM organizers t
    UNION ALL SELECT 'funders', funder, CAST(t AS VARCHAR) FROM funders t
    UNION ALL SELECT 'conferences', CAST(conference_id AS VARCHAR), CAST(t AS VARCHAR) FROM conferences t
    UNION ALL SELECT 'sessions', CAST(session_id AS VARCHAR), CAST(t AS VARCHAR) FROM sessions t
    UNION ALL SELECT 'agenda', CAST(entry_id AS VARCHAR), CAST(t AS VARCHAR) FROM agenda t
    UNION ALL SELECT 'conference_links', CAST(seq AS VARCHAR), CAST(t AS VARCHAR) FROM conference_links t
    UNION ALL SELECT 'admissions', CAST(seq AS VARCHAR), CAST(t AS VARCHAR) FROM admissions t
    UNION ALL SELECT 'requests', CAST(seq AS VARCHAR), CAST(t AS VARCHAR) FROM requests t
),
ids AS (
    SELECT table_name, row_id, count(*) AS n_rows, count(DISTINCT content) AS n_versions
    FROM stored
    GROUP BY table_name, row_id
)
SELECT table_name,
       count(row_id) AS n_ids,
       count(row_id) FILTER (n_rows > 1) AS n_repeated_ids,
       count(row_id) FILTER (n_versions > 1) AS n_conflicting_ids,
       CAST(coalesce(sum(n_rows) FILTER (row_id IS NULL), 0) AS BIGINT) AS n_rows_without_id
FROM ids
GROUP BY table_name
