WITH cells AS (
    SELECT 'venues' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM venues) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'committees' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM committees) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'coordinators' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM coordinators) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'participants' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM participants) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'organizers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM organizers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'funders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM funders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'conferences' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM conferences) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'sessions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sessions) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'agenda' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM agenda) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'conference_links' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM conference_links) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'admissions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM admissions) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'requests' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM requests) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       CASE WHEN column_name IN (
           'break_flag', 'city', 'committee_name', 'committee_type', 'description', 'email', 'entity',
           'first_name', 'funder', 'institution', 'keynote_flag', 'kind', 'last_name', 'participant_flag',
           'session_time', 'social_flag', 'sponsor', 'street', 'title', 'verb'
       ) THEN CAST(max(length(cell)) AS INTEGER) END AS max_length
FROM cells
GROUP BY table_name, column_name
