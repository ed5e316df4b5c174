WITH hosted AS (
    SELECT DISTINCT l.venue_id, conference_id, start_date, end_date
    FROM conference_links l JOIN conferences USING (conference_id)
    WHERE kind = 'hosting'
)
SELECT venue_id, a.conference_id AS conference_a, b.conference_id AS conference_b
FROM hosted a JOIN hosted b USING (venue_id)
WHERE a.conference_id < b.conference_id AND a.start_date <= b.end_date AND b.start_date <= a.end_date
