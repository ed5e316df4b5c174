WITH entries AS (
    SELECT DISTINCT * FROM agenda WHERE kind IN ('talk', 'extra')
),
admitted AS (
    SELECT DISTINCT * FROM admissions
),
assignments AS (
    SELECT DISTINCT * FROM conference_links WHERE kind = 'assignment'
),
hostings AS (
    SELECT DISTINCT * FROM conference_links WHERE kind = 'hosting'
),
blocked AS (
    SELECT *,
           (SELECT count(*) FROM entries x WHERE x.session_id = p.session_id)
               + (SELECT count(*) FROM admitted x WHERE x.session_id = p.session_id) AS blockers
    FROM sessions p
),
previews (table_name, row_id, n_blockers, n_cascaded) AS (
    SELECT 'venues', venue_id,
           (SELECT count(*) FROM conferences x WHERE x.venue_id = p.venue_id)
               + (SELECT count(*) FROM hostings x WHERE x.venue_id = p.venue_id),
           0
    FROM venues p
    UNION ALL
    SELECT 'committees', committee_id,
           (SELECT count(*) FROM organizers x WHERE x.committee_id = p.committee_id),
           0
    FROM committees p
    UNION ALL
    SELECT 'sessions', session_id, blockers, 0 FROM blocked
    UNION ALL
    SELECT 'coordinators', coordinator_id,
           (SELECT coalesce(sum(blockers), 0) FROM blocked x WHERE x.coordinator_id = p.coordinator_id),
           (SELECT count(*) FROM sessions x WHERE x.coordinator_id = p.coordinator_id)
    FROM coordinators p
    UNION ALL
    SELECT 'conferences', conference_id,
           (SELECT count(*) FROM assignments x WHERE x.conference_id = p.conference_id)
               + (SELECT coalesce(sum(blockers), 0) FROM blocked x WHERE x.conference_id = p.conference_id),
           (SELECT count(*) FROM sessions x WHERE x.conference_id = p.conference_id)
               + (SELECT count(*) FROM hostings x WHERE x.conference_id = p.conference_id)
    FROM conferences p
)
SELECT table_name, row_id, CAST(n_blockers AS BIGINT) AS n_blockers, n_cascaded, n_blockers = 0 AS deletable
FROM previews
