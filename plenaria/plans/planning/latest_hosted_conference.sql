WITH hosted AS (
    SELECT DISTINCT l.venue_id, conference_id, start_date, end_date
    FROM conference_links l JOIN conferences USING (conference_id)
    WHERE kind = 'hosting'
)
SELECT venue_id, count(h.conference_id) AS n_hosted,
       first(h.conference_id ORDER BY h.end_date DESC, h.conference_id) FILTER (h.end_date IS NOT NULL)
           AS conference_id,
       max(h.end_date) AS end_date
FROM venues LEFT JOIN hosted h USING (venue_id)
GROUP BY venue_id
