WITH claims AS (
    SELECT 'admission' AS key_name, session_id AS id_a, participant_id AS id_b, seq FROM admissions
    UNION ALL
    SELECT kind, conference_id, organizer_id, seq FROM conference_links WHERE kind = 'assignment'
    UNION ALL
    SELECT kind, conference_id, venue_id, seq FROM conference_links WHERE kind = 'hosting'
)
SELECT key_name, id_a, id_b, count(DISTINCT seq) AS n_rows, min(seq) AS kept_seq
FROM claims
WHERE id_a IS NOT NULL AND id_b IS NOT NULL
GROUP BY key_name, id_a, id_b
HAVING count(DISTINCT seq) > 1
