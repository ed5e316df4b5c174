WITH teams AS (
    SELECT DISTINCT conference_id, organizer_id FROM conference_links
    WHERE kind = 'assignment' AND conference_id IS NOT NULL AND organizer_id IS NOT NULL
),
busy AS (
    SELECT organizer_id, conference_id,
           start_date + CAST(unnest(range(end_date - start_date + 1)) AS INTEGER) AS on_day
    FROM teams JOIN conferences USING (conference_id)
    WHERE start_date <= end_date
),
loads AS (
    SELECT *, count(*) OVER (PARTITION BY organizer_id, on_day) AS n_running FROM busy
)
SELECT organizer_id, count(DISTINCT conference_id) AS n_conferences, coalesce(max(n_running), 0) AS peak,
       first(on_day ORDER BY n_running DESC, on_day) AS peak_date, count(DISTINCT on_day) AS busy_days
FROM organizers LEFT JOIN loads USING (organizer_id)
GROUP BY organizer_id
