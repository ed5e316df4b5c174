WITH stays AS (
    SELECT DISTINCT l.venue_id, conference_id, start_date, end_date
    FROM conference_links l JOIN conferences USING (conference_id)
    WHERE kind = 'hosting'
    UNION
    SELECT venue_id, conference_id, start_date, end_date FROM conferences
),
occupied AS (
    SELECT venue_id, conference_id,
           start_date + CAST(unnest(range(end_date - start_date + 1)) AS INTEGER) AS on_day
    FROM stays JOIN venues USING (venue_id)
    WHERE start_date <= end_date
),
loads AS (
    SELECT *, count(*) OVER (PARTITION BY venue_id, on_day) AS n_running FROM occupied
)
SELECT venue_id, CAST(date_trunc('month', on_day) AS DATE) AS month_start,
       count(DISTINCT conference_id) AS n_conferences,
       count(DISTINCT on_day) AS booked_days,
       count(DISTINCT on_day) FILTER (n_running >= 2) AS double_booked_days
FROM loads
GROUP BY venue_id, month_start
